"""Structured Streaming versions of the hourly roll-ups and document checks."""
