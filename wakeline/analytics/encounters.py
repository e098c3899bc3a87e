"""Vessel proximity analytics: encounters at sea, encounter networks and collision risks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY
from wakeline.analytics.tracks import MARK_SECONDS, resample
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import seconds_between
from wakeline.operators.components import connected_components
from wakeline.operators.joins import LookupTable
from wakeline.operators.sequences import SequenceSpec, find_runs
from wakeline.operators.spatial import close_pairs, with_port
from wakeline.sources.scratch import materialize

ENCOUNTER_NM = 0.25
MIN_ENCOUNTER_MARKS = 4

# A pair is at risk if both are under way, are within range, and will soon pass each other too closely.
UNDER_WAY_KNOTS = 3
RISK_RANGE_NM = 1
MIN_RELATIVE_KNOTS = 1.05
RISK_MINUTES = 20
SAFE_PASSING_NM = 0.25

_PAIR_KEY = ("a_mmsi", "b_mmsi")


def vessel_encounters(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Find periods of at least 30 minutes in which two vessels stayed close together outside ports."""
    samples = resample(
        with_port(fixes.select(*FIX_KEY, *geo.ROW_POSITION), ports), carry=["port_id"]
    )
    samples_at_sea = samples.filter("port_id IS NULL").select(
        "mmsi", "mark_time", *geo.ROW_POSITION
    )
    encounter_runs = find_runs(
        close_pairs(
            samples_at_sea,
            ["mark_time"],
            "mmsi",
            ENCOUNTER_NM,
            cube_nm=4 * ENCOUNTER_NM,
        ),
        SequenceSpec.in_time(*_PAIR_KEY, order="mark_time"),
        linked=f"{seconds_between('prev_mark_time', 'mark_time')} = {MARK_SECONDS}",
        ends=["distance_nm"],
        steps={"later_distances": "distance_nm"},
        keep=f"members >= {MIN_ENCOUNTER_MARKS}",
    )
    return encounter_runs.select(
        *named(
            mmsi_a="a_mmsi",
            mmsi_b="b_mmsi",
            start_time="first_mark_time",
            end_time="last_mark_time",
            marks="members",
            mean_distance_nm="(first_distance_nm + later_distances) / members",
        )
    )


def find_encounter_groups(encounters: DataFrame) -> DataFrame:
    """Return each vessel in the encounter graph with its connected component, group size and direct partner count."""
    edges = materialize(encounters.select("mmsi_a", "mmsi_b").distinct(), "links")
    endpoints = edges.selectExpr("explode(array(mmsi_a, mmsi_b)) AS mmsi")
    partner_counts = endpoints.groupBy("mmsi").agg(*named(partners="count(*)"))
    groups = connected_components(edges, "mmsi_a", "mmsi_b").select(
        *named(mmsi="node", group_id="component")
    )
    vessels = materialize(groups.join(partner_counts, "mmsi"), "groups")
    group_sizes = LookupTable.measured(
        vessels.groupBy("group_id").agg(*named(group_size="count(*)")), ["group_id"]
    )
    return group_sizes.join(vessels).select(
        "mmsi", "group_id", "group_size", "partners"
    )


def detect_collision_risks(fixes: DataFrame) -> DataFrame:
    """Find pairs with an unsafe closest point of approach (CPA) per sample time, assuming constant speed and course."""
    under_way = resample(fixes).filter(f"sog >= {UNDER_WAY_KNOTS} AND cog IS NOT NULL")
    velocity_cols = named(
        east="sog * sin(radians(cog))", north="sog * cos(radians(cog))"
    )
    # Range is measured on a local plane. Great-circle distance is barely longer, and under 1.5 times as long at a pole.
    search_radius = f"{RISK_RANGE_NM} * IF(abs(latitude) < 89, 1.01D, 1.5D)"
    samples = under_way.select("mmsi", "mark_time", *geo.ROW_POSITION, *velocity_cols)
    pairs = close_pairs(
        samples, ["mark_time"], "mmsi", search_radius, cube_nm=2 * RISK_RANGE_NM
    )
    lon_delta = geo.angle_between("a_longitude", "b_longitude")
    relative_motion = with_columns(
        pairs,
        x=f"{geo.NM_PER_DEGREE} * {lon_delta} * cos(radians((a_latitude + b_latitude) / 2))",
        y=f"{geo.NM_PER_DEGREE} * (b_latitude - a_latitude)",
        east="b_east - a_east",
        north="b_north - a_north",
    ).filter(f"hypot(east, north) > {MIN_RELATIVE_KNOTS}D")
    cpa_times = with_columns(
        relative_motion,
        hours="try_divide(-(x * east + y * north), east * east + north * north)",
    )
    risks = cpa_times.select(
        *named(mmsi_a="a_mmsi", mmsi_b="b_mmsi"),
        "mark_time",
        *named(
            range_nm="hypot(x, y)",
            minutes_to_closest="60 * hours",
            closest_nm="hypot(x + east * hours, y + north * hours)",
        ),
    )
    return risks.filter(
        f"range_nm <= {RISK_RANGE_NM} AND minutes_to_closest > 0 AND minutes_to_closest <= {RISK_MINUTES} "
        f"AND closest_nm < {SAFE_PASSING_NM}D"
    )
