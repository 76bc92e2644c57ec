"""Structured Streaming jobs over delivered files landing in a folder."""
