"""Queries for batch scoring and prediction store maintenance."""
