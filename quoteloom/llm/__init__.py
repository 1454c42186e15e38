"""Operators that turn web crawls into training data for language models.

Row-level operators return their input with the result columns appended, replacing any input
columns with the same names. See README.md in this folder for an overview.
"""
