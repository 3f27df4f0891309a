"""Structured Streaming jobs that update tables incrementally and accept arbitrarily late data."""
