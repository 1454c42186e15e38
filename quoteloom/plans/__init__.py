"""Lakehouse layers and the jobs that move quotes between them."""
