"""Publish polled feed responses as topic messages and decode messages back into records."""
