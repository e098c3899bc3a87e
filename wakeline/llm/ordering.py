"""Distributed ranks and prefix sums that scale to large groups by avoiding a window over an entire group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import named, with_columns
from wakeline.sources.scratch import materialize


def _with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_expr: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` per ``_group``. ``_slice`` must be non-decreasing in sort order."""
    slice_totals = df.groupBy("_group", "_slice").agg(
        *named(_amount=f"sum({value_expr})")
    )
    offset_expr = (
        "sum(_amount) OVER (PARTITION BY _group ORDER BY _slice) - _amount AS _before"
    )
    with_offsets = df.join(
        slice_totals.selectExpr("_group", "_slice", offset_expr), ["_group", "_slice"]
    )
    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.col("_before") + F.sum(F.expr(value_expr)).over(window) - F.expr(value_expr)
    )
    return with_offsets.withColumn(output_col, prefix_sum).drop(
        "_group", "_slice", "_before"
    )


def with_prefix_sum_by_hash(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    value_expr: str,
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` per ``group_col``, ordered by the 64-bit hash in ``hash_col``.

    Hashes are uniform, so equal-width hash ranges split each group into balanced slices, one per shuffle partition.
    Only subtotals are combined across slices, and the result doesn't depend on the slice count. Null is treated as a
    regular group.
    """
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = with_columns(
        df,
        _group=f"struct({group_col})",
        _slice=f"shiftright(shiftright({hash_col}, 32) * {num_slices}, 32)",
    )
    return _with_prefix_sum(sliced, [hash_col, *ties], value_expr, output_col)


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row index in the given sort order."""
    # Range boundaries are sampled, so materialize the slices to keep them stable across downstream reads.
    sliced = with_columns(
        df.repartitionByRange(*order_by), _group="0", _slice="spark_partition_id()"
    )
    return _with_prefix_sum(materialize(sliced, "slices"), order_by, "1", output_col)
