"""Helpers for adding named SQL expressions to a DataFrame as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy``, ``agg`` and ``observe``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is resolved against the columns of ``rows``."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def evaluate_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns like :func:`with_columns`, without re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference, which
    would parse the same text or JSON several times per row. The generator acts as a predicate pushdown barrier.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    evaluated = rows.selectExpr(
        "*", f"explode(array(named_struct({fields}))) AS _evaluated"
    )
    return with_columns(
        evaluated, **{name: f"_evaluated.`{name}`" for name in expressions}
    ).drop("_evaluated")
