"""Structured Streaming jobs over arriving export files and the update feed."""
