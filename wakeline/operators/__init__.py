"""Reusable DataFrame transformations. The row-level ones support both batch and streaming DataFrames."""
