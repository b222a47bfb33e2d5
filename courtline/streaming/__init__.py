"""Structured Streaming jobs over the landed document stream."""
