"""Structured Streaming jobs over the change-capture topic."""
