"""Structured Streaming jobs that consume the CDC feed."""
