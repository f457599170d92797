"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables. Nothing else in the library depends on this subpackage.
"""
