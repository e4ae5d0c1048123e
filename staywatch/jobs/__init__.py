"""Batch jobs. Each takes a session and locations, writes its output, and returns it or a summary of it."""
