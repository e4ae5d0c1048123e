"""Named queries. Each takes a SparkSession and a warehouse directory, and returns a DataFrame.

They are the quickest way to query a warehouse, and they show how the operators and jobs fit
together. A query that runs a job gives it a fresh workspace, so the warehouse itself is never modified.

Queries that can be expressed in SQL have a ``<name>.sql`` file alongside. The tests check that both results match.
"""
