"""Classifier training, persistence, deployment, scoring and inspection."""
