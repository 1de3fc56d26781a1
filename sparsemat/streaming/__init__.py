"""Structured Streaming jobs: loading text lines, running cell totals, the file catalog and multiply requests."""
