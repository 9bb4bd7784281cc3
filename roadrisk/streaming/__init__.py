"""Structured Streaming jobs over arriving accident records."""
