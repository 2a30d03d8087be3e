"""Structured Streaming jobs over arriving checkpoint files and requests."""
