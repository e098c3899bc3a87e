"""Vessel identity by MMSI: latest attributes, name history, and detection of ids shared by several transponders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from wakeline.analytics.fixes import (
    KNOTS,
    MAX_KNOTS,
    TRACK_SPEC,
    leg_metrics,
    extract_fixes,
)
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import utc_day
from wakeline.functions.rules import normalize_name
from wakeline.functions.text import finite, number, trim_to_null, whole_number
from wakeline.operators.sequences import (
    SequenceSpec,
    running_total,
    find_runs,
    with_neighbours,
)

# SQL expressions that parse each attribute from a report. Null means that the report doesn't provide it.
VESSEL_ATTRIBUTES = {
    "vessel_name": trim_to_null("vessel_name"),
    "imo": trim_to_null("imo"),
    "call_sign": trim_to_null("call_sign"),
    "vessel_type": whole_number("vessel_type"),
    "length_m": finite(number("length_m")),
}

# An id is flagged as shared on days with at least this many position jumps and at most this many legs per jump.
MIN_JUMPS = 5
MAX_LEGS_PER_JUMP = 10


def to_registry_records(fixes: DataFrame) -> DataFrame:
    """Convert each fix to a registry record, with an ``<attribute>_at`` timestamp for each non-null attribute."""
    timestamp_exprs = {
        f"{name}_at": f"IF({name} IS NULL, NULL, base_date_time)"
        for name in VESSEL_ATTRIBUTES
    }
    metadata_cols = named(
        first_seen="base_date_time",
        last_seen="base_date_time",
        fixes="1L",
        **timestamp_exprs,
    )
    return fixes.select("mmsi", *VESSEL_ATTRIBUTES, *metadata_cols)


def merge_registry_records(
    records: DataFrame, keys: Iterable[str | Column] = ("mmsi",)
) -> DataFrame:
    """Merge registry records that cover disjoint sets of fixes, keeping the latest non-null value of each attribute."""
    return records.groupBy(*keys).agg(
        *named(
            **{name: f"max_by({name}, {name}_at)" for name in VESSEL_ATTRIBUTES},
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
            fixes="sum(fixes)",
            **{f"{name}_at": f"max({name}_at)" for name in VESSEL_ATTRIBUTES},
        )
    )


def drop_attribute_timestamps(records: DataFrame) -> DataFrame:
    """Select the public registry columns, dropping the internal ``<attribute>_at`` timestamps."""
    return records.select(
        "mmsi", *VESSEL_ATTRIBUTES, "first_seen", "last_seen", "fixes"
    )


def build_vessel_registry(reports: DataFrame) -> DataFrame:
    """Return one row per vessel with its latest known attributes, computed from all reports in one batch."""
    return drop_attribute_timestamps(
        merge_registry_records(
            to_registry_records(extract_fixes(reports, **VESSEL_ATTRIBUTES))
        )
    )


def normalize_vessel_names(fixes: DataFrame) -> DataFrame:
    """Normalize ``vessel_name`` in detailed fixes so that comparisons ignore surrounding spaces and ASCII case."""
    return with_columns(fixes, vessel_name=normalize_name("vessel_name"))


def build_name_history(fixes: DataFrame) -> DataFrame:
    """Build each vessel's name history (SCD Type 2) from the output of :func:`normalize_vessel_names`.

    Reverting to an earlier name creates a new version.
    """
    periods = find_runs(
        fixes.filter("vessel_name IS NOT NULL"), TRACK_SPEC, same=["vessel_name"]
    )
    periods = periods.select(
        "mmsi",
        "vessel_name",
        *named(valid_from="first_base_date_time", fixes="members"),
    )
    history_spec = SequenceSpec.in_time("mmsi", order="valid_from")
    versions = with_neighbours(
        running_total(periods, history_spec, "version"), history_spec
    )
    return versions.selectExpr(
        "mmsi",
        "int(version) AS version",
        "vessel_name",
        "valid_from",
        "next_valid_from AS valid_to",
        "fixes",
    )


def detect_shared_id_days(fixes: DataFrame) -> DataFrame:
    """Find the days on which frequent position jumps indicate that several transponders share an id.

    Expects the output of :func:`normalize_vessel_names`.
    """
    legs = with_columns(
        with_neighbours(fixes, TRACK_SPEC, geo.ROW_POSITION),
        day=utc_day("base_date_time"),
        **leg_metrics(),
    )
    jump_nm = f"CASE WHEN {KNOTS} > {MAX_KNOTS} THEN distance_nm END"
    daily_stats = legs.groupBy("mmsi", "day").agg(
        *named(
            legs="count(seconds)",
            jumps=f"count({jump_nm})",
            max_jump_nm=f"max({jump_nm})",
            names="count(DISTINCT vessel_name)",
        )
    )
    return daily_stats.filter(
        f"jumps >= {MIN_JUMPS} AND jumps * {MAX_LEGS_PER_JUMP} >= legs"
    )
