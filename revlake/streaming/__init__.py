"""Structured Streaming jobs over the review and trainer topics."""
