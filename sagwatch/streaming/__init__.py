"""Structured Streaming jobs that process incoming reading lines and gauge messages."""
