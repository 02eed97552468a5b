"""Structured Streaming jobs over the pixel and edge-log tables."""
