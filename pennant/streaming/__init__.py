"""Structured Streaming jobs over the statistics feed."""
