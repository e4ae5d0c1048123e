"""Subscriber churn prediction and reporting with Apache Spark."""

__version__ = "0.1.0"
