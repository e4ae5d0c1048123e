"""Queries that report on the stored predictions."""
