"""Structured Streaming jobs: running counts and the durable message log."""
