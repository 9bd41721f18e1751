"""Readers and writers for dump files, tables, outputs and the shared scratch folder."""
