"""Structured Streaming jobs that update tables, alerts and monitors from the message topics."""
