"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions from DataFrames to DataFrames.
:mod:`arborist.llm.queries` applies them to stored tables.
"""
