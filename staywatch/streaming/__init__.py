"""Structured Streaming jobs.

Each job takes a session, data locations and a ``checkpoint`` directory, and returns its running query. Without
``every`` it processes the available data and stops; with a trigger interval such as ``"30 seconds"`` it keeps running.
Restarting a job from the same checkpoint neither loses nor duplicates records.
"""
