"""Structured Streaming jobs over the behaviour topic and text files."""
