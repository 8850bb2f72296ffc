"""Structured Streaming jobs that keep usage and revenue models current as rows arrive."""
