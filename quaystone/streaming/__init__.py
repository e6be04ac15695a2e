"""Structured Streaming jobs over arriving log and sensor files."""
