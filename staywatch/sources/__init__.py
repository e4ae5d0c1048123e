"""Data sources and sinks: CSV files, topics, tables and the shared workspace directory."""
