"""Metrics, chart data and search queries for the user-facing dashboard."""
