"""Structured Streaming jobs over postings as they land."""
