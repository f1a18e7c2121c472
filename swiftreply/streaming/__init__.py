"""Structured Streaming jobs over the post change feed."""
