"""Structured Streaming jobs for the rating log."""
