"""Streaming job history, persisted in time-partitioned tables instead of Spark's state store.

Each micro-batch reads only the hours it affects. History never expires, so rows can arrive out of order and
arbitrarily late, and memory usage does not grow over the lifetime of the job.
"""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named, with_columns
from wakeline.functions.clock import HOUR, period_number
from wakeline.sources.versioned import VersionedTable, these_parts

HOURS_PER_PART = 6


def hours_near(df: DataFrame, time: str, before: int = 0, after: int = 0) -> set[int]:
    """Collect the hour numbers from ``before`` seconds before to ``after`` seconds after each row's timestamp.

    The result size is bounded by the time span of the data, not the row count.
    """
    first, last = (
        f"floor((unix_seconds({time}) + {offset}) / {HOUR})"
        for offset in (-before, after)
    )
    return {
        hour
        for (hour,) in df.selectExpr(f"explode(sequence({first}, {last}))")
        .distinct()
        .collect()
    }


def in_hours(time: str, hours: Set[int]) -> str:
    """Return a SQL predicate testing whether ``time`` falls in one of the given hours."""
    return (
        f"{period_number(time, HOUR)} IN ({', '.join(map(str, sorted(hours)))})"
        if hours
        else "false"
    )


class HistoryTable:
    """An append-only table partitioned by the ``time`` column. Writes are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str) -> None:
        self.table = VersionedTable(
            spark, path, schema, part=period_number(time, HOURS_PER_PART * HOUR)
        )
        self._time = time

    def during(self, hours: Set[int], batch_id: int) -> DataFrame:
        """Read the rows in the given hours written by batches up to and including ``batch_id``."""
        part_filter = these_parts({hour // HOURS_PER_PART for hour in hours})
        return self.table.read(part_filter, batch_id + 1).filter(
            in_hours(self._time, hours)
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append all rows of a batch and return them as read back from storage."""
        return self.table.append(df, batch_id)

    def add_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return distinct rows absent from earlier batches. Duplicates are combined before the shuffle."""
        if self.table.latest_version(batch_id) < 0:
            return self.add(df.distinct(), batch_id)
        df.persist()
        try:
            existing = self.during(hours_near(df, self._time), batch_id - 1)
            combined = with_columns(df, seen="false").unionByName(
                with_columns(existing, seen="true")
            )
            return self.add(
                combined.groupBy(*df.columns)
                .agg(*named(seen="max(seen)"))
                .filter("NOT seen"),
                batch_id,
            )
        finally:
            df.unpersist()
