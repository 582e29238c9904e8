"""Structured Streaming jobs for the transaction feed and incoming extracts."""
