"""Structured Streaming jobs over landing folders of trip files."""
