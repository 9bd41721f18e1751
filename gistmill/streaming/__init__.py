"""Structured Streaming jobs that incrementally update the outputs as new files arrive."""
