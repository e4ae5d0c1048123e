"""Queries that evaluate the models and their stored scores."""
