"""Structured Streaming jobs over append-only deliveries of the source tables."""
