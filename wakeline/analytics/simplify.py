"""Simplify tracks with the Douglas-Peucker algorithm, treating longitude and latitude as planar coordinates.

Each task simplifies a batch of segments. A segment too large for one task is first split by distributed aggregations
at fixes that the algorithm would retain anyway, so the result doesn't depend on how the work is partitioned.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY
from wakeline.analytics.tracks import with_segment_number
from wakeline.functions import geo, named, with_columns
from wakeline.operators.groups import map_groups
from wakeline.operators.joins import LookupTable
from wakeline.operators.polylines import TIE, douglas_peucker_mask
from wakeline.operators.sequences import SequenceSpec, running_total, with_neighbours
from wakeline.sources.scratch import materialize

TOLERANCE_DEGREES = 0.002

# Maximum number of fixes in a polyline simplified by one task, which needs about 300 MB of memory.
TASK_FIXES = 1_500_000

# A span is the part of a segment between two retained fixes. Adjacent spans share their boundary fix, and the later
# span's copy is flagged as ``borrowed``.
_SPAN = ["mmsi", "segment_no", "span"]
_OUTPUT = "mmsi BIGINT, segment_no INT, base_date_time TIMESTAMP, longitude DOUBLE, latitude DOUBLE"


def _simplify_spans(fixes: pa.Table, spans: np.ndarray, tolerance: float) -> pa.Table:
    lon = fixes["longitude"].to_numpy()
    starts = np.flatnonzero(np.diff(spans, prepend=-1))
    ends = np.append(starts[1:], len(lon)) - 1
    lon_delta = np.diff(lon, prepend=lon[0])
    wraps = np.cumsum((lon_delta < -180).astype(int) - (lon_delta > 180))
    keep_mask = douglas_peucker_mask(
        lon + 360 * (wraps - wraps[starts][spans]),
        fixes["latitude"].to_numpy(),
        starts,
        ends,
        tolerance,
    )
    is_original = ~fixes["borrowed"].to_numpy()
    return fixes.select(
        ["mmsi", "segment_no", "base_date_time", "longitude", "latitude"]
    ).filter(keep_mask & is_original)


def _unwrap_longitudes(points: DataFrame) -> DataFrame:
    """Add ``x``, the longitude unwrapped across the antimeridian within each span."""
    span_spec = SequenceSpec.in_time(*_SPAN)
    lagged_points = with_neighbours(points, span_spec, ["longitude"], previous=True)
    with_wraps = running_total(
        lagged_points,
        span_spec,
        "turns",
        geo.wraparound_direction("prev_longitude", "longitude"),
    )
    return with_wraps.select(*points.columns, *named(x="longitude + 360 * turns"))


def _split_once(points: DataFrame, tolerance: float) -> DataFrame:
    """Run one Douglas-Peucker level as aggregations, splitting each span in two or reducing it to its endpoints."""

    def aggregate_by_span(df: DataFrame, **agg_exprs: str) -> LookupTable:
        return LookupTable.measured(df.groupBy(*_SPAN).agg(*named(**agg_exprs)), _SPAN)

    point_struct = "struct(base_date_time AS time, x, latitude AS y)"
    span_points = with_columns(
        aggregate_by_span(
            points, head=f"min({point_struct})", tail=f"max({point_struct})"
        ).join(points),
        run="tail.x - head.x",
        rise="tail.y - head.y",
        rightward="x - head.x",
        up="latitude - head.y",
    )
    projection = "greatest(0, least(1, coalesce(try_divide(rightward * run + up * rise, run * run + rise * rise), 0)))"
    span_points = with_columns(
        span_points,
        distance=f"hypot(rightward - {projection} * run, up - {projection} * rise)",
    )

    is_interior = "base_date_time > head.time AND base_date_time < tail.time"
    farthest_points = (
        aggregate_by_span(span_points, farthest="max(distance)")
        .join(span_points)
        .filter(f"{is_interior} AND distance >= farthest - {TIE}")
    )
    split_time = f"IF(min_by(distance, base_date_time) - {tolerance}D > {TIE}, min(base_date_time), NULL)"
    split_sides = f"""CASE WHEN corner IS NULL THEN IF({is_interior}, array(), array(false))
                     WHEN base_date_time = corner THEN array(false, true)
                     ELSE array(base_date_time > corner) END"""
    split_spans = (
        aggregate_by_span(farthest_points, corner=split_time)
        .join(span_points)
        .selectExpr("*", f"explode({split_sides}) AS later")
    )
    return with_columns(
        split_spans,
        span="unix_seconds(IF(later, corner, head.time))",
        borrowed="borrowed OR later AND base_date_time = corner",
    ).select(*points.columns)


def _split_oversized_spans(points: DataFrame, tolerance: float) -> DataFrame:
    """Split spans until none has more than ``TASK_FIXES`` fixes."""
    columns, completed_spans = points.columns, []
    while True:
        oversized = LookupTable.measured(
            points.groupBy(*_SPAN).count().filter(f"count > {TASK_FIXES}"), _SPAN
        )
        if not oversized.size_bytes:
            return reduce(DataFrame.union, completed_spans, points.select(*columns))
        flagged_points = oversized.join(points)
        completed_spans.append(flagged_points.filter("count IS NULL").select(*columns))
        points = flagged_points.filter("count IS NOT NULL").drop("count")
        if "x" not in points.columns:
            points = materialize(_unwrap_longitudes(points), "spans")
        points = materialize(_split_once(points, tolerance), "spans")


def simplify_segments(
    segments: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify a materialized table of fixes that already have a ``segment_no``."""
    points = segments.select(
        *FIX_KEY, "segment_no", *geo.ROW_POSITION, *named(span="0L", borrowed="false")
    )
    simplify = partial(_simplify_spans, tolerance=tolerance)
    return map_groups(
        _split_oversized_spans(points, tolerance),
        _SPAN,
        ["base_date_time"],
        simplify,
        _OUTPUT,
    )


def simplify_tracks(
    fixes: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Return the fixes needed to approximate each segment within ``tolerance`` degrees, with their ``segment_no``."""
    return simplify_segments(
        with_segment_number(fixes.select(*FIX_KEY, *geo.ROW_POSITION)), tolerance
    )
