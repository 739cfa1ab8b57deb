"""Structured Streaming jobs over the claim movement feed."""
