"""Structured Streaming jobs over landing folders of deliveries."""
