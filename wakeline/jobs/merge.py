"""Merge the archive and the live stream into one position per vessel and second, and reconcile them by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.fixes import FIX_KEY, prepare_reports
from wakeline.functions import named, with_columns
from wakeline.functions.clock import DAY, period_number, utc_day
from wakeline.functions.rules import KNOWN_COG, KNOWN_SOG
from wakeline.operators.events import DELAY_SECONDS, MAX_DELAY_SECONDS, clean_events
from wakeline.schemas import EVENT_FIELDS, EVENT_SCHEMA, LINEAGE_SCHEMA, MOTION_FIELDS
from wakeline.sources.versioned import VersionedTable

_ARRIVAL_ORDER = "broker_time, topic, partition, offset"


def extract_stream_positions(messages: DataFrame) -> DataFrame:
    """Return clean events with "unknown" sentinels set to null. Drop future-dated events but keep all late ones."""
    events = clean_events(messages).filter(f"{DELAY_SECONDS} >= -{MAX_DELAY_SECONDS}")
    return with_columns(events, sog=KNOWN_SOG, cog=KNOWN_COG)


def _deduplicate_positions(rows: DataFrame) -> DataFrame:
    """Keep one row per key: the archive row with the lowest ``line_id``, or else the last stream event to arrive.

    Input order and duplicate rows don't affect the result.
    """
    # Bitwise NOT reverses the line_id order. Stream rows have a null line_id, so they rank below all archive rows.
    preferred_row = f"max(struct(~line_id AS rank, {_ARRIVAL_ORDER}, line_id, {', '.join(MOTION_FIELDS)}))"
    merged = rows.groupBy(*FIX_KEY).agg(
        *named(best=preferred_row, in_stream="max(in_stream)")
    )
    return merged.select(*FIX_KEY, "best.*", "in_stream")


class MergedPositions:
    """Persistent table of merged positions. Each upsert rewrites only the day partitions present in its input."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{EVENT_SCHEMA}, in_stream BOOLEAN, line_id BIGINT, broker_time TIMESTAMP, {LINEAGE_SCHEMA}"
        self._table = VersionedTable(
            spark, path, schema, part=period_number("base_date_time", DAY)
        )

    def merge_reports(self, reports: DataFrame) -> None:
        """Upsert reports from daily files, overwriting stream positions with the same key."""
        self._table.upsert(
            prepare_reports(reports).selectExpr(
                *EVENT_FIELDS, "false AS in_stream", "line_id"
            ),
            _deduplicate_positions,
        )

    def merge_messages(self, messages: DataFrame) -> None:
        """Upsert a batch of topic messages. Archive positions always take precedence."""
        self._table.upsert(
            with_columns(extract_stream_positions(messages), in_stream="true"),
            _deduplicate_positions,
        )

    def read(self) -> DataFrame:
        """Return each position with its ``origin`` (history or stream) and whether it appeared in the stream."""
        origin = "IF(line_id IS NULL, 'stream', 'history') AS origin"
        return self._table.read().selectExpr(*EVENT_FIELDS, origin, "in_stream")


def reconcile(fixes: DataFrame, messages: DataFrame) -> DataFrame:
    """Count archive-only, stream-only, matching and conflicting positions per day."""
    coordinates = "struct(longitude, latitude)"
    history = fixes.select(*FIX_KEY, *named(history=coordinates))
    stream = (
        extract_stream_positions(messages)
        .groupBy(*FIX_KEY)
        .agg(*named(live=f"max_by({coordinates}, struct({_ARRIVAL_ORDER}))"))
    )
    counts = {
        "history_only": "count_if(live IS NULL)",
        "stream_only": "count_if(history IS NULL)",
        "agreeing": "count_if(history = live)",
        "conflicting": "count_if(history != live)",
    }
    joined = history.join(stream, list(FIX_KEY), "full")
    vessel_counts = joined.groupBy(*named(day=utc_day("base_date_time")), "mmsi").agg(
        *named(**counts, archived="count(history)")
    )
    totals = {name: f"sum({name})" for name in counts}
    return vessel_counts.groupBy("day").agg(
        *named(**totals, stream_only_vessels="count_if(archived = 0)")
    )
