"""Structured Streaming jobs over captured pages landed as files."""
