"""Vessel activity in polygon zones such as protected areas and slow zones.

Overlapping zones are evaluated independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY, MAX_LEG_SECONDS, TRACK_SPEC
from wakeline.analytics.tracks import RUN_SECONDS
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import seconds_between
from wakeline.functions.text import is_finite
from wakeline.operators.sequences import (
    SequenceSpec,
    with_overlapping_blocks,
    find_runs,
)
from wakeline.operators.spatial import ZoneIndex


def zone_visits(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect zone visits with entry, exit and dwell time. One fix outside the zone or a reporting gap ends a visit."""
    enriched = ZoneIndex(zones, "struct(zone_id, zone_kind)").with_zones(
        fixes.select(*FIX_KEY, *geo.ROW_POSITION)
    )
    blocks = with_overlapping_blocks(enriched, TRACK_SPEC, behind=MAX_LEG_SECONDS)
    fixes_with_lag = with_columns(
        blocks, follows=f"lag(base_date_time) {TRACK_SPEC.over()}"
    ).filter("own")
    visits = find_runs(
        fixes_with_lag.selectExpr(*FIX_KEY, "block", "follows", "inline(zones)"),
        SequenceSpec.in_time("mmsi", "zone_id"),
        same=["zone_kind"],
        ends=["follows"],
        linked=f"follows = prev_base_date_time AND {seconds_between('follows', 'base_date_time')} <= {MAX_LEG_SECONDS}",
    )
    time_columns = named(
        first_time="first_base_date_time",
        last_time="last_base_date_time",
        seconds=RUN_SECONDS,
    )
    return visits.select(
        "zone_id", "zone_kind", "mmsi", *time_columns, *named(fixes="members")
    )


def summarize_zone_speeding(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate speed limit violations and maximum speed per speed-limited zone and vessel."""
    zone_index = ZoneIndex(
        zones.filter(is_finite("speed_limit")), "struct(zone_id, speed_limit)"
    )
    zone_fixes = zone_index.with_zones(fixes.filter("sog IS NOT NULL")).selectExpr(
        *FIX_KEY, "sog", "inline(zones)"
    )
    return zone_fixes.groupBy("zone_id", "mmsi").agg(
        *named(
            fixes="count(*)",
            speeding_fixes="count_if(sog > speed_limit)",
            speeding_share="count_if(sog > speed_limit) / count(*)",
            max_sog="max(sog)",
            max_time="min(struct(-sog, base_date_time)).base_date_time",
        )
    )
