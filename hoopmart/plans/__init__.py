"""Batch jobs: loads, reports, checks and analyses."""
