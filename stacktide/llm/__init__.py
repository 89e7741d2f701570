"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, operators treat null text as empty, return one output row per input
row, produce identical results for duplicate rows, and return empty output for empty input. Added
columns overwrite input columns of the same name.
"""
