"""Monitor the event topic and the valid events table for drift, data loss and ingestion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.functions import json_values, named, with_columns
from wakeline.functions.clock import HOUR, period_start, seconds_between, utc_day
from wakeline.functions.rules import IS_CLEAN, violation_counts
from wakeline.functions.text import INTEGER_PATTERN
from wakeline.operators import quantiles
from wakeline.operators.sequences import SequenceSpec, with_neighbours
from wakeline.schemas import EVENT_FIELDS

_PARTITION_KEYS = ("topic", "partition")
_OFFSETS_PER_BLOCK = 1 << 18


def audit_cleaning_rules(valid_events: DataFrame) -> DataFrame:
    """Count stored events per processing day that the batch rules or the producer's looser rule would drop."""
    missing_id_and_position = "mmsi IS NULL AND nanvl(latitude, NULL) IS NULL AND nanvl(longitude, NULL) IS NULL"
    return valid_events.groupBy(*named(day=utc_day("processed_at"))).agg(
        *named(
            events="count(*)",
            **violation_counts(),
            batch_would_drop=f"count_if(NOT {IS_CLEAN})",
            producer_would_skip=f"count_if({missing_id_and_position})",
            untimed="count_if(base_date_time IS NULL)",
        )
    )


def count_payload_keys(messages: DataFrame) -> DataFrame:
    """Count the top-level keys and value types in all JSON object payloads, including rejected ones."""
    entries = messages.select("broker_time", *named(text="string(payload)")).selectExpr(
        "*",
        f"explode({json_values.parse_object('text', 'MAP<STRING, VARIANT>')}) AS (json_key, value)",
    )
    # VARIANT can't distinguish integers from decimals beyond 64 bits, so re-parse those rare values as strings.
    is_oversized_integer = (
        "abs(CAST(value AS DOUBLE)) >= pow(2, 63) "
        f"AND from_json(text, 'MAP<STRING, STRING>')[json_key] RLIKE r'{INTEGER_PATTERN}'"
    )
    json_type = f"""CASE WHEN kind = 'VOID' THEN 'null' WHEN kind = 'BIGINT' THEN 'integer'
                         WHEN kind = 'STRING' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean'
                         WHEN kind = 'ARRAY' THEN 'array' WHEN kind = 'OBJECT' THEN 'object'
                         WHEN {is_oversized_integer} THEN 'integer' ELSE 'decimal' END"""
    key_counts = (
        with_columns(entries, kind=json_values.kind("value"))
        .groupBy("json_key", *named(json_type=json_type))
        .agg(
            *named(
                messages="count(*)",
                first_seen="min(broker_time)",
                last_seen="max(broker_time)",
            )
        )
    )
    return with_columns(key_counts, expected=f"json_key IN {EVENT_FIELDS}")


def find_offset_gaps(valid_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Find offset ranges missing from both the valid events table and the topic (rejected, lost or expired unread).

    A gap is marked ``expired`` if it precedes every offset that the broker still retains for its partition.
    """
    known_offsets = valid_events.select(*_PARTITION_KEYS, "offset").union(
        messages.select(*_PARTITION_KEYS, "offset")
    )
    offset_spec = SequenceSpec(_PARTITION_KEYS, "offset", "offset", _OFFSETS_PER_BLOCK)
    gaps = with_neighbours(
        known_offsets,
        offset_spec,
        keep="next_offset > offset AND next_offset - 1 > offset",
    )
    earliest_offsets = messages.groupBy(*_PARTITION_KEYS).agg(
        *named(oldest="min(offset)")
    )
    return gaps.join(earliest_offsets, list(_PARTITION_KEYS), "left").select(
        *_PARTITION_KEYS,
        *named(
            first_missing="offset + 1",
            last_missing="next_offset - 1",
            missing="next_offset - 1 - offset",
            expired="oldest IS NULL OR next_offset <= oldest",
        ),
    )


def compute_ingest_lag(valid_events: DataFrame) -> DataFrame:
    """Compute exact quantiles of event-to-processing lag, in seconds, per partition and processing hour."""
    keys = [*_PARTITION_KEYS, "hour_start"]
    events = with_columns(
        valid_events,
        hour_start=period_start("processed_at", HOUR),
        lag=seconds_between("base_date_time", "processed_at"),
    )
    counts = events.groupBy(*keys).agg(
        *named(
            events="count(*)",
            batches="count(DISTINCT processed_at)",
            late_events=f"count_if(lag > {HOUR})",
            future_events="count_if(lag < 0)",
        )
    )
    lag_exprs = {
        "median_lag": quantiles.percentile("lag", 50),
        "p95_lag": quantiles.percentile("lag", 95),
    }
    lag_exprs["max_lag"] = "max(lag)"
    lag_stats = (
        quantiles.histogram(events, keys, "lag").groupBy(*keys).agg(*named(**lag_exprs))
    )
    return counts.join(lag_stats, keys, "left").select(
        *keys, "events", "batches", *lag_exprs, "late_events", "future_events"
    )
