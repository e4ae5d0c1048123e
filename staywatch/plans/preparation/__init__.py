"""Queries that load, clean, profile and encode subscriber data."""
