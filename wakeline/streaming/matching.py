"""Continuously reconcile the live feed with the event topic to find positions missing from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named
from wakeline.functions.clock import HOUR, exact_seconds_between, period_number
from wakeline.operators.events import accepted_events
from wakeline.operators.feed import classify_frames, position_frames
from wakeline.schemas import LINEAGE_FIELDS, LINEAGE_SCHEMA
from wakeline.sources.versioned import VersionedTable, these_parts
from wakeline.streaming.history import HistoryTable, hours_near
from wakeline.streaming.runtime import StreamJob, table_path

MATCH_TOLERANCE_SECONDS = 60

_POSITION_COLUMNS = ["mmsi", "longitude", "latitude"]
_SIGHTING_COLUMNS = ["received_at", *_POSITION_COLUMNS]
_BASE_SCHEMA = f"mmsi BIGINT, longitude DOUBLE, latitude DOUBLE, {LINEAGE_SCHEMA}"


def open_feed_matches(spark: SparkSession, root: str) -> VersionedTable:
    """Open the output table of :func:`start_matching` under ``root``."""
    schema = f"received_at TIMESTAMP, {_BASE_SCHEMA}, broker_time TIMESTAMP"
    return VersionedTable(
        spark, table_path(root), schema, part=period_number("received_at", HOUR)
    )


def _time_bucket(time_column: str, offset_seconds: int = 0) -> str:
    return f"floor((unix_seconds({time_column}) + {offset_seconds}) / {2 * MATCH_TOLERANCE_SECONDS})"


def _match_sightings(sightings: DataFrame, messages: DataFrame) -> DataFrame:
    """Left join sightings to messages on vessel and position, within the time tolerance.

    The join key includes a time bucket to avoid skew from moored vessels that report the same position for days.
    """
    buckets = f"explode(array({_time_bucket('received_at', -MATCH_TOLERANCE_SECONDS)}, {_time_bucket('received_at', MATCH_TOLERANCE_SECONDS)})) AS slot"
    candidates = messages.selectExpr("*", f"{_time_bucket('broker_time')} AS slot")
    within_tolerance = f"abs({exact_seconds_between('received_at', 'broker_time')}) <= {MATCH_TOLERANCE_SECONDS}"
    matches = (
        sightings.selectExpr("*", buckets)
        .join(candidates, [*_POSITION_COLUMNS, "slot"])
        .filter(within_tolerance)
    )
    return sightings.join(matches, _SIGHTING_COLUMNS, "left")


def start_matching(
    frames: DataFrame, messages: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain a table pairing each distinct feed sighting with every message at the same position within a minute.

    An unmatched sighting has one row with null lineage until a match arrives. Both inputs are persisted and each batch
    recomputes the affected hours, so either stream can lag arbitrarily far behind the other.
    """
    table = open_feed_matches(frames.sparkSession, root)
    history = HistoryTable(
        frames.sparkSession,
        f"{root}/arrivals",
        f"at TIMESTAMP, on_feed BOOLEAN, {_BASE_SCHEMA}",
        "at",
    )

    def update_matches(batch: DataFrame, batch_id: int) -> None:
        hours = hours_near(
            history.add(batch, batch_id),
            "at",
            MATCH_TOLERANCE_SECONDS,
            MATCH_TOLERANCE_SECONDS,
        )
        sightings = (
            history.during(hours, batch_id)
            .filter("on_feed")
            .selectExpr("at AS received_at", *_POSITION_COLUMNS)
        )
        padded_history = history.during(
            {hour + offset for hour in hours for offset in (-1, 0, 1)}, batch_id
        )
        candidates = padded_history.filter("NOT on_feed").selectExpr(
            "at AS broker_time", *_POSITION_COLUMNS, *LINEAGE_FIELDS
        )
        table.replace(
            _match_sightings(sightings.distinct(), candidates),
            these_parts(hours),
            batch_id,
        )

    feed_positions = position_frames(classify_frames(frames)).select(
        *_POSITION_COLUMNS, *named(at="received_at", on_feed="true")
    )
    topic_positions = accepted_events(messages).select(
        *_POSITION_COLUMNS, *LINEAGE_FIELDS, *named(at="broker_time", on_feed="false")
    )
    combined = feed_positions.unionByName(topic_positions, allowMissingColumns=True)
    complete_positions = combined.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("at", *_POSITION_COLUMNS))
    )
    return StreamJob(every).each_batch(complete_positions, root, update_matches)
