"""Per-vessel track analytics: legs, segments, stops, reporting gaps, position spikes and resampling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import (
    FIX_KEY,
    IS_CONTINUOUS,
    KNOTS,
    MAX_KNOTS,
    MAX_LEG_SECONDS,
    MOVING_KNOTS,
    TRACK_SPEC,
    implied_knots,
    leg_metrics,
    with_continuous_leg,
)
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import HOUR, seconds_between
from wakeline.operators.sequences import (
    SequenceSpec,
    running_total,
    find_runs,
    with_neighbours,
)
from wakeline.operators.spatial import with_port

GAP_SECONDS = 2 * HOUR
MIN_STOP_SECONDS = 1_800
MAX_DRIFT_NM = 0.5
MARK_SECONDS = 600

RUN_SECONDS = seconds_between("first_base_date_time", "last_base_date_time")


def track_legs(fixes: DataFrame) -> DataFrame:
    """Compute the duration, distance and implied speed between consecutive fixes of each vessel."""
    pairs = with_neighbours(fixes, TRACK_SPEC, geo.ROW_POSITION).filter(
        "next_base_date_time IS NOT NULL"
    )
    legs = pairs.select(
        "mmsi",
        *named(
            start_time="base_date_time", end_time="next_base_date_time", **leg_metrics()
        ),
    )
    return with_columns(legs, knots=KNOTS, continuous=IS_CONTINUOUS)


def summarize_vessel_days(fixes: DataFrame) -> DataFrame:
    """Aggregate fix counts, speeds, distance and time under way per vessel and day.

    Reporting gaps and position jumps are excluded from the distance and duration totals.
    """
    daily_stats = (
        with_continuous_leg(fixes)
        .groupBy("mmsi", "block")
        .agg(
            *named(
                day="date_from_unix_date(int(block))",
                fixes="count(*)",
                first_time="min(base_date_time)",
                last_time="max(base_date_time)",
                mean_sog="avg(sog)",
                max_sog="max(sog)",
                distance_nm="sum(distance_nm)",
                tracked_seconds="sum(seconds)",
                moving_seconds=f"sum(IF(seconds > 0 AND {KNOTS} >= {MOVING_KNOTS}, seconds, 0))",
            )
        )
    )
    return daily_stats.drop("block")


def track_segments(fixes: DataFrame) -> DataFrame:
    """Split each track into continuous segments at reporting gaps and position jumps.

    Segments are numbered from 1 per vessel. An isolated fix forms its own segment.
    """
    runs = find_runs(
        fixes,
        TRACK_SPEC,
        ends=geo.ROW_POSITION,
        steps=leg_metrics("prev_", ""),
        linked=IS_CONTINUOUS,
    )
    segments = running_total(
        runs, SequenceSpec.in_time("mmsi", order="first_base_date_time"), "segment_no"
    )
    return segments.select(
        "mmsi",
        *named(
            segment_no="int(segment_no)",
            start_time="first_base_date_time",
            end_time="last_base_date_time",
            start_longitude="first_longitude",
            start_latitude="first_latitude",
            end_longitude="last_longitude",
            end_latitude="last_latitude",
            fixes="members",
        ),
        "distance_nm",
    )


def with_segment_number(fixes: DataFrame) -> DataFrame:
    """Add a ``segment_no`` column to the fixes, matching the numbering of :func:`track_segments`."""
    flagged = with_columns(with_continuous_leg(fixes), ends_segment="int(seconds = 0)")
    totals = running_total(
        flagged.select(*fixes.columns, "block", "ends_segment"),
        TRACK_SPEC,
        "ended",
        "ends_segment",
    )
    return totals.select(
        *fixes.columns, *named(segment_no="int(ended - ends_segment + 1)")
    )


def reporting_gaps(
    fixes: DataFrame, ports: DataFrame, threshold_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Find gaps between fixes longer than ``threshold_seconds``, with their start position and an ``at_sea`` flag."""
    leg_exprs = leg_metrics()
    gaps = with_neighbours(
        fixes,
        TRACK_SPEC,
        geo.ROW_POSITION,
        keep=f"{leg_exprs['seconds']} > {threshold_seconds}",
    )
    return with_port(gaps, ports).select(
        "mmsi",
        *named(
            gap_start="base_date_time",
            gap_end="next_base_date_time",
            seconds=leg_exprs["seconds"],
        ),
        *geo.ROW_POSITION,
        *named(distance_nm=leg_exprs["distance_nm"], at_sea="port_id IS NULL"),
    )


def position_spikes(fixes: DataFrame) -> DataFrame:
    """Find outlier fixes that imply an impossible speed to both neighbours, when the direct leg is plausible."""
    knots_in = implied_knots("prev_", "")
    knots_out = implied_knots("", "next_")
    knots_direct = implied_knots("prev_", "next_")
    is_spike = f"{knots_in} > {MAX_KNOTS} AND {knots_out} > {MAX_KNOTS} AND {knots_direct} <= {MAX_KNOTS}"
    spikes = with_neighbours(
        fixes, TRACK_SPEC, geo.ROW_POSITION, previous=True, keep=is_spike
    )
    return spikes.select(
        *FIX_KEY, *geo.ROW_POSITION, *named(knots_in=knots_in, knots_out=knots_out)
    )


def vessel_stops(fixes: DataFrame, min_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    """Detect each vessel's stops, with their position and duration. Fixes with a null speed are ignored."""
    leg = leg_metrics("prev_", "")
    stops = find_runs(
        with_columns(fixes.filter("sog IS NOT NULL"), still=f"sog < {MOVING_KNOTS}"),
        TRACK_SPEC,
        same=["still"],
        ends=geo.ROW_POSITION,
        linked=f"NOT still OR {leg['seconds']} <= {MAX_LEG_SECONDS} AND {leg['distance_nm']} <= {MAX_DRIFT_NM}",
        keep=f"still AND {RUN_SECONDS} >= {min_seconds}",
    )
    return stops.select(
        "mmsi",
        *named(
            start_time="first_base_date_time",
            end_time="last_base_date_time",
            seconds=RUN_SECONDS,
            fixes="members",
            longitude="first_longitude",
            latitude="first_latitude",
        ),
    )


def resample(
    fixes: DataFrame, step: int = MARK_SECONDS, carry: Iterable[str] = ("sog", "cog")
) -> DataFrame:
    """Resample each track at every multiple of ``step`` seconds, interpolating along continuous legs only.

    ``fix_time`` and the columns in ``carry`` are forward-filled from the fix at the start of the leg.
    """
    start = "unix_seconds(base_date_time)"
    first_index = f"ceil({start} / {step})"
    last_index = f"ceil(({start} + seconds) / {step}) - 1"
    legs = with_continuous_leg(fixes).filter(f"{first_index} <= {last_index}")
    samples = legs.selectExpr(
        "*", f"explode(sequence({first_index}, {last_index})) AS mark"
    )
    fraction = f"((mark * {step} - {start}) / seconds)"
    interpolated = with_columns(
        samples,
        longitude=f"longitude + {fraction} * {geo.angle_between('longitude', 'next_longitude')}",
        latitude=f"latitude + {fraction} * (next_latitude - latitude)",
    )
    return interpolated.select(
        "mmsi",
        *named(
            mark_time=f"timestamp_seconds(mark * {step})",
            longitude=geo.wrap_degrees("longitude"),
        ),
        "latitude",
        *named(fix_time="base_date_time"),
        *carry,
    )
