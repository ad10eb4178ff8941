"""Structured Streaming jobs that incrementally update tables as listing files arrive."""
