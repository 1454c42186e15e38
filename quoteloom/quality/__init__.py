"""Data quality checks for every stage: polls, topics, bronze records, raw quotes and prices."""
