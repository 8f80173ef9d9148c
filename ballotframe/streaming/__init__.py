"""Structured Streaming jobs over landed objects."""
