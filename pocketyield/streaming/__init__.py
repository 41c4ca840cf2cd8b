"""Structured Streaming jobs over the swap feed."""
