"""Readers and writers. Every reader declares its schema, and bad input is flagged, not dropped."""
