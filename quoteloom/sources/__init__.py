"""Data sources and sinks: input datasets, topics, object stores, tables and databases."""
