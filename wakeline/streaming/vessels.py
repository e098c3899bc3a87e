"""Streaming tables of each vessel's latest position and coverage sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named, with_columns
from wakeline.functions.clock import DAY, period_number, seconds_between
from wakeline.functions.rules import KNOWN_SOG
from wakeline.schemas import EVENT_SCHEMA
from wakeline.sources.versioned import VersionedTable, parts_from
from wakeline.streaming.live import open_event_history, filter_timely_events
from wakeline.streaming.runtime import StreamJob, table_path

SESSION_GAP_SECONDS = 1_800

# Sort key for selecting a vessel's latest event. The columns after the timestamp break ties.
_LATEST_ORDER_COLUMNS = ("base_date_time", "latitude", "longitude", "sog", "cog")


def open_latest_positions(spark: SparkSession, root: str) -> VersionedTable:
    """Open the table that :func:`start_latest_positions` maintains under ``root``."""
    return VersionedTable(
        spark, table_path(root), EVENT_SCHEMA, newest=_LATEST_ORDER_COLUMNS
    )


def start_latest_positions(
    messages: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Start a job that tracks each vessel's latest timely event, writing one row per vessel in each micro-batch.

    Taking the maximum is unaffected by duplicate or out-of-order events, so batches do not need to read the table.
    """
    table = open_latest_positions(messages.sparkSession, root)

    def append_latest_positions(events: DataFrame, batch_id: int) -> None:
        latest_events = events.groupBy("mmsi").agg(
            *named(newest=f"max(struct({', '.join(_LATEST_ORDER_COLUMNS)}))")
        )
        table.append(latest_events.select("mmsi", "newest.*"), batch_id)

    return StreamJob(every).each_batch(
        filter_timely_events(messages), root, append_latest_positions
    )


def open_vessel_sessions(spark: SparkSession, root: str) -> VersionedTable:
    """Open the table that :func:`start_sessions` maintains under ``root``, partitioned by session end day."""
    schema = "mmsi BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, events BIGINT, max_sog DOUBLE"
    return VersionedTable(
        spark, table_path(root), schema, part=period_number("end_time", DAY)
    )


def _preaggregate_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events into partial sessions by vessel and time bucket.

    Each bucket is as long as the session gap, so a vessel's events in it always belong to the same session
    and can be aggregated before the shuffle.
    """
    buckets = events.groupBy(
        "mmsi", *named(slot=period_number("base_date_time", SESSION_GAP_SECONDS))
    )
    aggregations = named(
        start_time="min(base_date_time)",
        end_time="max(base_date_time)",
        events="count(*)",
        max_sog=f"max({KNOWN_SOG})",
    )
    return buckets.agg(*aggregations).drop("slot")


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each vessel's sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart.

    A vessel has at most 48 stored and 48 new sessions per day.
    """
    window_spec = "PARTITION BY mmsi ORDER BY start_time"
    previous_max_end = f"max(end_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gaps = with_columns(
        sessions, silence=seconds_between(previous_max_end, "start_time")
    )
    sessionized = with_columns(
        with_gaps,
        session=f"count_if(silence > {SESSION_GAP_SECONDS}) OVER ({window_spec})",
    )
    return sessionized.groupBy("mmsi", "session").agg(
        *named(
            start_time="min(start_time)",
            end_time="max(end_time)",
            events="sum(events)",
            max_sog="max(max_sog)",
        )
    )


def start_sessions(
    messages: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Start a job that sessionizes each vessel's events, splitting on gaps longer than 30 minutes.

    The table includes open sessions, and a late-arriving event can merge two existing sessions.
    """
    table = open_vessel_sessions(messages.sparkSession, root)
    history = open_event_history(messages.sparkSession, f"{root}/events")

    def upsert_sessions(events: DataFrame, batch_id: int) -> None:
        sessions = _preaggregate_sessions(history.add_unseen(events, batch_id))
        # An event just after midnight can extend a session in the previous day's partition.
        table.upsert(
            sessions,
            _merge_sessions,
            batch_id,
            affected=lambda days: parts_from(min(days) - 1),
        )

    return StreamJob(every).each_batch(
        filter_timely_events(messages), root, upsert_sessions
    )
