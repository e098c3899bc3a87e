"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns. Row-preserving operators add their result columns to the input,
overwriting any existing columns with the same names. No other column names are reserved.
"""
