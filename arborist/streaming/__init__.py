"""Structured Streaming jobs over curated term files.

Beside each job lies a ``<query>.sql`` file stating its final result in plain
SQL over the whole table, for comparison in tests.
"""
