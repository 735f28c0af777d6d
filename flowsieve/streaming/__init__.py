"""Structured Streaming jobs. All retain late data and resume exactly where they stopped."""
