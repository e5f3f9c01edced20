"""Structured Streaming jobs over the alert feed."""
