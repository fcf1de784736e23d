"""Structured Streaming jobs that incrementally update tables as articles and edges arrive."""
