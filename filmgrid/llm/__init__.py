"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents and, below it, the
query that applies it to the ``documents`` table of a folder.
"""
