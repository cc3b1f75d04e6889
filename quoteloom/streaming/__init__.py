"""Structured Streaming jobs over the live message feed and the bar feed."""
