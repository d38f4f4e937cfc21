"""Structured Streaming jobs: topic landing and continuously maintained silver and state tables."""
