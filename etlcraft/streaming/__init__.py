"""Structured Streaming jobs: file notifications and continuously updated metrics."""
