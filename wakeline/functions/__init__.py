"""Builders for row-level Spark SQL expressions.

Each function takes expressions (usually column names) and returns a SQL string, so the results compose freely and work
in ``where``, ``selectExpr``, lambdas and plain SQL. All of them use only built-in functions and produce the
same results in any session time zone, with ANSI mode on or off.
"""

from wakeline.functions.columns import evaluate_once, named, with_columns

__all__ = ["evaluate_once", "named", "with_columns"]
