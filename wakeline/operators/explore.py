"""Explore stored data: previews, the latest events and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import with_columns

DEFAULT_VIEW = "ais"
PREVIEW_ROWS = 5
REPLAY_ROWS = 10_000

# Up to this rank, Spark applies the window group limit in each task before the shuffle.
_TRIMMED_RANK = 1_000
_SHARDS = 256


def latest_events(valid_events: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recently processed events. Rows in a micro-batch share a timestamp, so lineage breaks ties."""
    return valid_events.orderBy(
        F.desc("processed_at"), "topic", "partition", F.desc("offset")
    ).limit(count)


def head_rows(reports: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` lines of each daily file with a 1-based ``row_no``. No task receives a whole file."""

    def limit_per_group(df: DataFrame, partition_by: str) -> DataFrame:
        numbered = with_columns(
            df,
            row_no=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY line_id)",
        )
        return numbered.filter(f"row_no <= {int(count)}")

    other_cols = [name for name in reports.columns if name != "file_date"]
    if count > _TRIMMED_RANK:
        reports = limit_per_group(
            reports, f"file_date, pmod(xxhash64(line_id), {_SHARDS})"
        )
    return limit_per_group(reports, "file_date").select(
        "file_date", "row_no", *other_cols
    )


def run_sql(df: DataFrame, statement: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Register ``df`` as a temporary view named ``view`` and run a SQL statement against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement)
