"""Data sources and sinks: files, databases, CDC feeds and stored tables."""
