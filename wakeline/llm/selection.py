"""Collect a bounded number of top-ranked rows from a large table to the driver, without a global sort."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_DRAW_RANGE = 1 << 53


def draw(seed: int, *columns: str) -> str:
    """Return a SQL expression for a deterministic, uniformly distributed hash of ``columns``."""
    return f"pmod(xxhash64({seed}, {', '.join(columns)}), {_DRAW_RANGE})"


def _oversampled_size(min_rows: int) -> int:
    """Return an expected sample size that yields at least ``min_rows`` rows with very high probability."""
    return min_rows + 8 * math.isqrt(min_rows) + 32


def _candidate_predicate(level_counts: Mapping[int, int], quota: int) -> str:
    """Build a predicate that keeps slightly more than ``quota`` rows, given the row count per level."""
    for level in sorted(level_counts, reverse=True):
        if level_counts[level] >= quota:
            draw_threshold = min(
                _DRAW_RANGE * _oversampled_size(quota) // level_counts[level],
                _DRAW_RANGE,
            )
            return f"(level > {level} OR level = {level} AND draw < {draw_threshold})"
        quota -= level_counts[level]
    return "true"


def take_top_by_quota(df: DataFrame, quotas: Mapping[int, int]) -> pa.Table:
    """Collect the top rows per ``choice``, up to its quota, ordered by ``level`` descending and then ``draw``.

    ``level`` is a low-cardinality integer and ``draw`` comes from :func:`draw`. A histogram of levels determines each
    quota's cutoff, so the number of collected rows stays close to the total quota regardless of the task count. Rows
    are deduplicated on choice, level and draw, which may leave a quota unfilled.
    """
    histogram = df.groupBy("choice", "level").count().collect()
    predicate = " OR ".join(
        f"choice = {choice} AND {_candidate_predicate({level: n for key, level, n in histogram if key == choice}, quota)}"
        for choice, quota in quotas.items()
    )
    candidates = (
        df.filter(predicate).dropDuplicates(["choice", "level", "draw"]).toArrow()
    )
    ranked = candidates.sort_by([("level", "descending"), ("draw", "ascending")])
    return pa.concat_tables(
        ranked.filter(pc.field("choice") == choice)[:quota]
        for choice, quota in quotas.items()
    )
