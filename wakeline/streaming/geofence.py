"""Alert whenever a vessel enters or leaves a zone.

Alerts are written in the same micro-batch as the triggering event, without waiting for late data. A late event can
shift a crossing, so each batch recomputes alerts from the hour of its earliest event onward. The table therefore
always reflects exactly the events processed so far, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.fixes import FIX_KEY, TRACK_SPEC
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import DAY, HOUR, period_number
from wakeline.operators.sequences import with_neighbours
from wakeline.operators.spatial import ZoneIndex
from wakeline.sources.versioned import VersionedTable, parts_from
from wakeline.streaming.live import filter_timely_events
from wakeline.streaming.runtime import StreamJob, table_path

_POSITION_SCHEMA = (
    "mmsi BIGINT, base_date_time TIMESTAMP, longitude DOUBLE, latitude DOUBLE"
)
_HOUR_NUMBER = period_number("base_date_time", HOUR)

# Timely events span two hours, so later batches rarely need to recompute further back than this.
_OPEN_HOURS = 3

_DAWN_OF_TIME = "TIMESTAMP '0000-01-01 00:00:00Z'"
_END_OF_TIME = "TIMESTAMP '+10000-01-01 00:00:00Z'"


def open_geofence_alerts(spark: SparkSession, root: str) -> VersionedTable:
    """Open the output table of :func:`start_geofence` under ``root``."""
    schema = "zone_id BIGINT, mmsi BIGINT, base_date_time TIMESTAMP, change STRING, longitude DOUBLE, latitude DOUBLE"
    return VersionedTable(spark, table_path(root), schema)


def _with_previous_zones(positions: DataFrame) -> DataFrame:
    """Deduplicate positions to one per vessel and second, and add the previous position's zones as ``was_in``."""
    deduplicated = positions.groupBy(*FIX_KEY).agg(
        *named(best="max(struct(latitude, longitude, zones))")
    )
    tracks = with_neighbours(
        deduplicated.select(*FIX_KEY, "best.*"), TRACK_SPEC, ["zones"], previous=True
    )
    return with_columns(tracks, was_in="coalesce(prev_zones, array())")


def _detect_zone_crossings(tracks: DataFrame) -> DataFrame:
    zone_diff = "explode(concat(array_except(zones, was_in), array_except(was_in, zones))) AS zone_id"
    return with_columns(
        tracks.selectExpr("*", zone_diff),
        change="IF(array_contains(zones, zone_id), 'enter', 'exit')",
    )


class _GeofenceProcessor:
    """Micro-batch handler for a job's tables. Each batch starts from the prior snapshot, so retries are idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.trail = VersionedTable(
            spark,
            f"{root}/trail",
            f"{_POSITION_SCHEMA}, zones ARRAY<BIGINT>, was_in ARRAY<BIGINT>",
        )
        self.inside = VersionedTable(
            spark, f"{root}/inside", "mmsi BIGINT, zones ARRAY<BIGINT>"
        )
        self.alerts = open_geofence_alerts(spark, root)

    def __call__(self, positions: DataFrame, batch_id: int) -> None:
        positions.persist()
        try:
            first_hour, last_hour = positions.selectExpr(
                f"min({_HOUR_NUMBER})", f"max({_HOUR_NUMBER})"
            ).first()
            if first_hour is not None:
                self._revise(positions, batch_id, first_hour, last_hour)
        finally:
            positions.unpersist()

    def _revise(
        self, positions: DataFrame, batch_id: int, first_hour: int, last_hour: int
    ) -> None:
        # Partitions are numbered by their last hour. Recent data is partitioned by hour, and a backlog by day.
        affected_parts = parts_from(first_hour)
        end_of_day = f"{period_number('base_date_time', DAY)} * 24 + 23"
        part_expr = f"least({end_of_day}, greatest({_HOUR_NUMBER}, {max(first_hour, last_hour - _OPEN_HOURS)}))"

        existing = self.trail.read(affected_parts, batch_id)
        zone_state = self.inside.read(before=batch_id)
        # Seed each vessel's zones from `was_in` of its first stored position in the recomputed range, falling back to
        # its current state.
        initial_state = (
            existing.selectExpr(*FIX_KEY, "was_in AS zones")
            .unionByName(with_columns(zone_state, base_date_time=_END_OF_TIME))
            .groupBy("mmsi")
            .agg(
                *named(
                    zones="min_by(zones, base_date_time)", base_date_time=_DAWN_OF_TIME
                )
            )
        )
        combined = (
            existing.drop("was_in")
            .unionByName(positions)
            .unionByName(initial_state, allowMissingColumns=True)
        )
        self.trail.replace(
            _with_previous_zones(combined).filter("latitude IS NOT NULL"),
            affected_parts,
            batch_id,
            part_expr,
        )

        updated_tracks = self.trail.read(affected_parts, batch_id + 1)
        self.alerts.replace(
            _detect_zone_crossings(updated_tracks), affected_parts, batch_id, part_expr
        )
        final_state = (
            updated_tracks.select(*FIX_KEY, "zones")
            .unionByName(with_columns(zone_state, base_date_time=_DAWN_OF_TIME))
            .groupBy("mmsi")
            .agg(*named(zones="max_by(zones, base_date_time)"))
        )
        self.inside.replace(final_state.filter("size(zones) > 0"), version=batch_id)


def start_geofence(
    messages: DataFrame, zones: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain ``enter`` and ``exit`` alerts. Vessels start outside all zones; reporting gaps do not change state."""
    positions = ZoneIndex(zones).with_zones(
        filter_timely_events(messages).select(*FIX_KEY, *geo.ROW_POSITION)
    )
    return StreamJob(every).each_batch(
        positions, root, _GeofenceProcessor(messages.sparkSession, root)
    )
