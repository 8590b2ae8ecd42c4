"""Structured Streaming jobs. Each processes the available data and then stops, so it can run on any schedule."""
