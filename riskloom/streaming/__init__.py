"""Restartable Structured Streaming jobs that score incoming records and monitor logged scores."""
