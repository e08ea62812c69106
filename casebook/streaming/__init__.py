"""Structured Streaming jobs that consume the landing directory and the update feed."""
