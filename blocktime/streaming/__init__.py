"""Structured Streaming jobs that incrementally update data lake tables as new files arrive."""
