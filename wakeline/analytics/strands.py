"""Separate the interleaved fixes of transponders that share an id into strands: plausible single-vessel tracks.

Two fixes with the same id, consecutive or not, are linked if a continuous leg could join them. A strand is a connected
component of this graph. Tasks find local components within blocks of a few hours, each overlapping the last 30 minutes
of the previous block. Fixes in the overlap link the local components of adjacent blocks, and only those edges need a
distributed connected components pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.analytics.fixes import MAX_KNOTS, MAX_LEG_SECONDS
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import HOUR
from wakeline.functions.geo import EARTH_RADIUS_NM
from wakeline.operators.components import connected_components, merge_roots
from wakeline.operators.groups import map_groups
from wakeline.operators.sequences import SequenceSpec, with_overlapping_blocks
from wakeline.sources.scratch import materialize

BLOCK_SECONDS = 6 * HOUR

# Maximum angular distance between two linked fixes, with a small safety margin.
_MAX_LINK_RADIANS = 1.01 * MAX_KNOTS * MAX_LEG_SECONDS / HOUR / EARTH_RADIUS_NM


def _split_by_spatial_gaps(
    group_ids: np.ndarray, lon: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    """Split groups at gaps wider than the maximum link distance, so that distant transponders are never compared."""
    for axis in (np.sin(lat), np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon)):
        order = np.lexsort((axis, group_ids))
        is_boundary = (np.diff(group_ids[order]) != 0) | (
            np.diff(axis[order]) > _MAX_LINK_RADIANS
        )
        group_ids = np.empty_like(group_ids)
        group_ids[order] = np.concatenate([[0], np.cumsum(is_boundary)])
    return group_ids


def _find_strand_roots(
    times: np.ndarray, lon: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    """Return the index of the earliest fix in each fix's strand. The inputs must be sorted by ``times``."""

    def is_linked(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        sin_half_dlat = np.sin((lat[dst] - lat[src]) / 2)
        sin_half_dlon = np.sin((lon[dst] - lon[src]) / 2)
        haversine = np.minimum(
            sin_half_dlat**2 + np.cos(lat[src]) * np.cos(lat[dst]) * sin_half_dlon**2, 1
        )
        distance = 2 * EARTH_RADIUS_NM * np.arcsin(np.sqrt(haversine))
        return distance / ((times[dst] - times[src]) / HOUR) <= MAX_KNOTS

    roots = np.arange(len(times))
    window_end = np.searchsorted(times, times + MAX_LEG_SECONDS, side="right")
    src, dst = roots, roots + 1
    next_root_change = dst
    # Scan forward from all fixes in vectorized steps, skipping fixes already known to be in the same strand.
    while (in_window := dst < window_end[src]).any():
        src, dst = src[in_window], dst[in_window]
        candidates = np.flatnonzero(roots[src] != roots[dst])
        edges = candidates[is_linked(src[candidates], dst[candidates])]
        if edges.size:
            roots = merge_roots(roots, src[edges], dst[edges])
            root_changes = np.append(np.flatnonzero(np.diff(roots)) + 1, len(roots))
            next_root_change = np.repeat(root_changes, np.diff(root_changes, prepend=0))
        dst = np.where(roots[src] == roots[dst], next_root_change[dst], dst + 1)
    return roots


def _label_block_strands(fixes: pa.Table, blocks: np.ndarray) -> pa.Table:
    """Label each fix with ``local_start``, the start time of its strand within its block."""
    lon = np.radians(fixes["longitude"].to_numpy())
    lat = np.radians(fixes["latitude"].to_numpy())
    epoch_seconds = fixes["second"].to_numpy()
    # Offset the spatial groups along a single timeline, far enough apart that no link can span two groups.
    times = (
        _split_by_spatial_gaps(blocks, lon, lat) * 2 * BLOCK_SECONDS
        + epoch_seconds
        - fixes["block"].to_numpy() * BLOCK_SECONDS
    )
    order = np.argsort(times)
    local_start = epoch_seconds[order][
        _find_strand_roots(times[order], lon[order], lat[order])
    ]
    return (
        fixes.select(["mmsi", "second", "own"])
        .take(order)
        .append_column("local_start", pa.array(local_start))
    )


def split_strands(fixes: DataFrame) -> DataFrame:
    """Return one row per fix, with the start time and fix count of its strand."""
    points = fixes.select(
        "mmsi", *named(second="unix_seconds(base_date_time)"), *geo.ROW_POSITION
    )
    blocks = with_overlapping_blocks(
        points,
        SequenceSpec(("mmsi",), "second", "second", BLOCK_SECONDS),
        behind=MAX_LEG_SECONDS,
    )
    schema = "mmsi BIGINT, second BIGINT, own BOOLEAN, local_start BIGINT"
    local_labels = materialize(
        map_groups(blocks, ["mmsi", "block"], [], _label_block_strands, schema),
        "strands",
    )

    overlap_fixes = local_labels.filter(
        f"pmod(second, {BLOCK_SECONDS}) >= {BLOCK_SECONDS - MAX_LEG_SECONDS}"
    )
    edges = (
        overlap_fixes.groupBy("mmsi", "second")
        .agg(*named(a="min(local_start)", b="max(local_start)"))
        .filter("a != b")
    )
    components = connected_components(edges, "a", "b", scope="mmsi").toDF(
        "mmsi", "local_start", "start"
    )

    unique_fixes = local_labels.filter("own")
    local_strands = (
        unique_fixes.groupBy("mmsi", "local_start")
        .count()
        .join(components, ["mmsi", "local_start"], "left")
    )
    resolved_strands = with_columns(
        local_strands, strand_start="timestamp_seconds(coalesce(start, local_start))"
    )
    local_strands = materialize(resolved_strands.drop("start"), "pieces")
    strand_sizes = local_strands.groupBy("mmsi", "strand_start").agg(
        *named(strand_fixes="sum(count)")
    )
    # Both join sides are materialized, so adaptive query execution splits the skewed partition of a very long strand.
    strands = local_strands.join(
        materialize(strand_sizes, "sizes"), ["mmsi", "strand_start"]
    )
    return unique_fixes.join(strands, ["mmsi", "local_start"]).select(
        "mmsi",
        *named(base_date_time="timestamp_seconds(second)"),
        "strand_start",
        "strand_fixes",
    )
