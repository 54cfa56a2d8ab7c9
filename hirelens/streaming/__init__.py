"""Structured Streaming jobs over the application and candidate streams."""
