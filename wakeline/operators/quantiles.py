"""Exact quantiles of integer values, such as seconds, without collecting a group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions import named, with_columns


def histogram(
    rows: DataFrame, keys: Sequence[str], value: str, **extra_aggs: str
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, as input for the aggregates below.

    ``frequency`` is the value's row count, ``cumulative`` the running count and ``total`` the group's row count. Rows
    are pre-aggregated before the shuffle, so a group's size is bounded by its value range, not its row count.
    ``extra_aggs`` are additional aggregates over each value's rows.
    """
    counts = (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(*named(frequency="count(*)", **extra_aggs))
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {value} ROWS BETWEEN UNBOUNDED PRECEDING"
    return with_columns(
        counts,
        cumulative=f"sum(frequency) OVER ({window} AND CURRENT ROW)",
        total=f"sum(frequency) OVER ({window} AND UNBOUNDED FOLLOWING)",
    )


def percentile(value: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile of a histogram."""
    return f"min(IF(cumulative * 100 >= total * {percent}, {value}, NULL))"


def median(value: str) -> str:
    """Return a SQL aggregate for the median of a histogram, averaging the two middle values for even counts."""
    return f"(({percentile(value, 50)} + min(IF(cumulative * 2 > total, {value}, NULL))) / 2)"
