"""Operators that prepare text, page and vector collections for training language models.

Each module holds one operator that takes DataFrames and plain arguments;
``jobs`` applies them to the tables of a data folder.
"""
