"""Batch jobs that take input data and paths, write their output, and report the results."""
