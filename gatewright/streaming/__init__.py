"""Structured Streaming jobs that incrementally update tables as requests and log rows arrive."""
