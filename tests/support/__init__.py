"""Synthetic test data and shared comparison helpers."""
