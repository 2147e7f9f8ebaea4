"""Structured Streaming jobs over the raw news topic."""
