"""Queries that fit and compare classifiers."""
