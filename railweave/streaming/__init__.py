"""Structured Streaming jobs that incrementally update tables from incoming feeds."""
