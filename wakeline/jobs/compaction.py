"""Compact the valid table's small files into a table partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.functions import named
from wakeline.functions.clock import utc_day
from wakeline.sources.tables import replace_table

ROWS_PER_FILE = 5_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted table's row count doesn't match the input's."""


def compact_valid_table(
    valid_events: DataFrame, output_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite ``output_path`` with the valid events, partitioned by ``event_day``, and return the new table.

    Events without a timestamp fall back to their processing date. Rebalancing writes one file for a low-volume day
    and splits a high-volume day across tasks by size. The row count is validated before existing output is replaced.
    The input is not modified.
    """

    def validate_row_count(compacted: DataFrame) -> None:
        expected_count = valid_events.count()
        written_count = compacted.count()
        if written_count != expected_count:
            raise CompactionError(
                f"Compaction gave {written_count} rows for {output_path}, but the input has {expected_count}"
            )

    events_with_day = valid_events.select(
        *named(event_day=utc_day("coalesce(base_date_time, processed_at)")),
        *valid_events.drop("event_day"),
    )
    return replace_table(
        events_with_day.hint("rebalance", "event_day"),
        output_path,
        "event_day",
        rows_per_file,
        validate_row_count,
    )
