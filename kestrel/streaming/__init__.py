"""Structured Streaming jobs: topic scoring with dead letters, and request-log monitoring with state."""
