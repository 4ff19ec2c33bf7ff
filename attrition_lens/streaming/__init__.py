"""Structured Streaming jobs that keep dashboard figures current."""
