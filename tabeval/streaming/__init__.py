"""Structured Streaming jobs over arriving snapshot rows."""
