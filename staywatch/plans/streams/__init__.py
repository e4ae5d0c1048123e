"""Queries that inspect messages and run the streaming jobs on the recorded topic."""
