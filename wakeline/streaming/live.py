"""Live events: the clean, timely, deduplicated topic events that the live jobs consume.

Clean events are excluded only by the timeliness check. Retries are deduplicated against stored events from the same
hour rather than with a watermark, so messages can arrive in any order, even if a partition stalls for days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named
from wakeline.operators.events import (
    DELAY_SECONDS,
    MAX_DELAY_SECONDS,
    accepted_events,
    clean_events,
)
from wakeline.operators.joins import LookupTable
from wakeline.schemas import EVENT_FIELDS, EVENT_SCHEMA, LINEAGE_FIELDS, MOTION_FIELDS
from wakeline.streaming.history import HistoryTable
from wakeline.streaming.runtime import StreamJob, table_path

IS_TIMELY = f"(abs({DELAY_SECONDS}) <= {MAX_DELAY_SECONDS})"


def filter_timely_events(messages: DataFrame) -> DataFrame:
    """Return the six fields of clean events with an event time within an hour of arrival. Does not deduplicate."""
    # Adding zero normalizes -0.0 to 0.0 without changing other values, so it doesn't matter which duplicate is kept.
    motion_columns = named(**{field: f"{field} + 0D" for field in MOTION_FIELDS})
    return (
        clean_events(messages)
        .filter(IS_TIMELY)
        .select("mmsi", "base_date_time", *motion_columns)
    )


def open_event_history(spark: SparkSession, path: str) -> HistoryTable:
    """Open the live event history table. Events are duplicates only if all their fields match."""
    return HistoryTable(spark, path, EVENT_SCHEMA, "base_date_time")


def filter_untimely_events(messages: DataFrame) -> DataFrame:
    """Return clean events that fail the timeliness check, with a ``reason`` of untimed, late or future."""
    reason = f"CASE WHEN base_date_time IS NULL THEN 'untimed' WHEN {DELAY_SECONDS} > 0 THEN 'late' ELSE 'future' END"
    untimely = clean_events(messages).filter(f"{IS_TIMELY} IS NOT TRUE")
    return untimely.select(
        *LINEAGE_FIELDS,
        "broker_time",
        *EVENT_FIELDS,
        *named(reason=reason, delay_seconds=DELAY_SECONDS),
    )


def enrich_events(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich every accepted event with vessel name, type and length. ``known`` indicates a registry match."""
    vessel_columns = ["vessel_name", "vessel_type", "length_m"]
    vessels = registry.selectExpr("mmsi", "true AS known", *vessel_columns)
    lookup = LookupTable.measured(
        vessels, ["mmsi"], extra_bytes="coalesce(octet_length(vessel_name), 0)"
    )
    enriched = lookup.join(accepted_events(messages))
    return enriched.select(
        *LINEAGE_FIELDS, *EVENT_FIELDS, *named(known="known IS TRUE"), *vessel_columns
    )


def start_live_events(
    messages: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Deduplicate live events and append them to a table."""
    history = open_event_history(messages.sparkSession, table_path(root))
    return StreamJob(every).each_batch(
        filter_timely_events(messages), root, history.add_unseen
    )


def read_live_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the output table of :func:`start_live_events` under ``root``."""
    return open_event_history(spark, table_path(root)).table.read()


def start_untimely_events(
    messages: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Append untimely events to a separate table so they can be merged later."""
    return StreamJob(every).append(filter_untimely_events(messages), root)


def start_enrichment(
    messages: DataFrame, registry: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Append enriched events to a table. The registry is read once, when the job starts."""
    return StreamJob(every).append(enrich_events(messages, registry), root)
