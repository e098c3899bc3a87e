"""Incrementally update the vessel registry as daily files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.fixes import FIX_KEY, first_lines, prepare_reports
from wakeline.analytics.identity import (
    VESSEL_ATTRIBUTES,
    to_registry_records,
    merge_registry_records,
    drop_attribute_timestamps,
)
from wakeline.functions import named
from wakeline.functions.clock import DAY, period_number
from wakeline.sources.versioned import VersionedTable

_ATTRIBUTES_SCHEMA = "vessel_name STRING, imo STRING, call_sign STRING, vessel_type BIGINT, length_m DOUBLE"
_FIX_SCHEMA = (
    f"mmsi BIGINT, base_date_time TIMESTAMP, line_id BIGINT, {_ATTRIBUTES_SCHEMA}"
)
_VESSEL_SCHEMA = f"mmsi BIGINT, {_ATTRIBUTES_SCHEMA}, first_seen TIMESTAMP, last_seen TIMESTAMP, fixes BIGINT"
_RECORD_SCHEMA = f"{_VESSEL_SCHEMA}, {', '.join(f'{name}_at TIMESTAMP' for name in VESSEL_ATTRIBUTES)}"


class VesselRegistry:
    """Persistent registry with one row per vessel, holding its latest known attributes.

    A report can reappear in another day's file, so summing across batches would double-count it. The registry is
    therefore derived from deduplicated fixes and one aggregate per vessel and day. A batch rewrites only the day
    partitions it has reports for, and re-aggregates only the vessels in those partitions. Merges are idempotent and
    order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._fixes = VersionedTable(
            spark,
            f"{path}/fixes",
            _FIX_SCHEMA,
            part=period_number("base_date_time", DAY),
        )
        self._days = VersionedTable(
            spark, f"{path}/days", _RECORD_SCHEMA, part=period_number("first_seen", DAY)
        )
        self._vessels = VersionedTable(spark, f"{path}/vessels", _VESSEL_SCHEMA)

    def merge(self, reports: DataFrame) -> None:
        """Upsert the vessels from a batch of daily files. This also completes any interrupted merge."""
        self._fixes.upsert(
            prepare_reports(reports, **VESSEL_ATTRIBUTES).select(
                *FIX_KEY, "line_id", *VESSEL_ATTRIBUTES
            ),
            first_lines,
        )
        version = self._fixes.latest_version()
        stale_partitions = self._fixes.changed_since(self._days.latest_version())
        daily_records = merge_registry_records(
            to_registry_records(self._fixes.read(stale_partitions)),
            ["mmsi", *named(day=self._days.part)],
        )
        self._days.replace(daily_records, stale_partitions, version)

        affected_mmsis = self._days.read(
            self._days.changed_since(self._vessels.latest_version())
        ).select("mmsi")
        updated_vessels = drop_attribute_timestamps(
            merge_registry_records(
                self._days.read().join(affected_mmsis, "mmsi", "left_semi")
            )
        )
        unchanged_vessels = self._vessels.read().join(
            affected_mmsis, "mmsi", "left_anti"
        )
        self._vessels.replace(
            unchanged_vessels.unionByName(updated_vessels), version=version
        )

    def read(self) -> DataFrame:
        """Return the registry as of the last completed merge."""
        return self._vessels.read()
