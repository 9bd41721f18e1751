"""Batch jobs that read inputs, write outputs and report on what they wrote."""
