"""Sentiment scorers and shared scoring logic."""
