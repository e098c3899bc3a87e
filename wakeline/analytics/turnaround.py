"""Vessel wait times outside a port, and turnaround times from the start of the wait to departure."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY, MOVING_KNOTS, TRACK_SPEC
from wakeline.analytics.ports import port_calls
from wakeline.analytics.tracks import vessel_stops
from wakeline.functions import geo, named, with_columns
from wakeline.functions.rules import vessel_group
from wakeline.operators import quantiles
from wakeline.operators.sequences import CUMULATIVE_FRAME, partition_by_block
from wakeline.operators.spatial import with_nearest_port, with_port
from wakeline.sources.scratch import materialize

_GROUP_KEY = ["port_id", "vessel_group"]


def _detect_calls_and_stops(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the union of port calls and stops, flagged by ``is_call``, using one scan and one shuffle of the fixes."""
    # Both branches read the full shuffle output, so keep only what they need: the vessel type when in port,
    # whether the vessel is stationary, and its position when it is.
    is_stationary = f"sog < {MOVING_KNOTS}"
    required_columns = named(
        vessel_type="IF(port_id IS NULL, NULL, vessel_type)",
        sog=f"CASE WHEN {is_stationary} THEN 0 WHEN sog IS NOT NULL THEN {MOVING_KNOTS} END",
        **{axis: f"IF({is_stationary}, {axis}, NULL)" for axis in geo.ROW_POSITION},
    )
    fixes_with_port = with_port(
        fixes.select(*FIX_KEY, *geo.ROW_POSITION, "sog", "vessel_type"), ports
    )
    partitioned = partition_by_block(
        fixes_with_port.select(*FIX_KEY, "port_id", *required_columns), TRACK_SPEC
    )
    calls = with_columns(
        port_calls(partitioned, ports=None, carry=["vessel_type"]),
        at="arrival",
        is_call="true",
    )
    stops = with_columns(vessel_stops(partitioned), at="end_time", is_call="false")
    return calls.unionByName(stops, allowMissingColumns=True).drop(
        "arrival", "end_time", "fixes"
    )


def compute_call_wait_times(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Compute the ``wait`` and ``turnaround`` of each port call, in seconds.

    The wait is the total duration of the stops since the previous call that are nearest to this port but outside it.
    """
    calls_and_stops = materialize(_detect_calls_and_stops(fixes, ports), "stays")
    calls = calls_and_stops.filter("is_call")
    stops = with_nearest_port(
        calls_and_stops.filter("NOT is_call").drop("port_id"), ports
    ).filter("NOT in_port")

    # Skew is bounded: calls and stops last at least 30 minutes, so even a placeholder MMSI adds at most 96 rows a day.
    window_spec = "PARTITION BY mmsi ORDER BY at, is_call DESC"
    next_port = f"lead(IF(is_call, port_id, NULL)) IGNORE NULLS OVER ({window_spec})"
    last_departure = f"max(departure) OVER ({window_spec} {CUMULATIVE_FRAME})"
    timeline = with_columns(
        calls.unionByName(stops, allowMissingColumns=True),
        is_wait=f"NOT is_call AND port_id = {next_port} AND (start_time <= {last_departure}) IS NOT TRUE",
    )
    timeline = with_columns(
        timeline,
        waited=f"sum(IF(is_wait, seconds, 0)) OVER ({window_spec} {CUMULATIVE_FRAME})",
    )
    calls_with_wait = with_columns(
        timeline.filter("is_call"),
        vessel_group=vessel_group("vessel_type"),
        wait=f"waited - lag(waited, 1, 0) OVER ({window_spec})",
    )
    return calls_with_wait.select(
        "mmsi",
        *_GROUP_KEY,
        "still_in_port",
        "wait",
        *named(turnaround="wait + seconds"),
    )


def compute_port_turnaround(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Aggregate calls, vessels, waits and the median turnaround of completed calls per port and vessel group.

    The detailed fixes are scanned once.
    """
    # Count each vessel on only one call per group, so all metrics are additive and can be aggregated in the histogram.
    # The calls are already partitioned by vessel, so row_number() needs no extra shuffle.
    row_number = f"row_number() OVER (PARTITION BY mmsi, {', '.join(_GROUP_KEY)} ORDER BY turnaround, still_in_port)"
    calls = with_columns(compute_call_wait_times(fixes, ports), place=row_number)
    traffic_metrics = {
        "calls": "count(*)",
        "vessels": "count(IF(place = 1, mmsi, NULL))",
        "waited_calls": "count_if(wait > 0)",
        "wait_seconds": "sum(wait)",
    }
    histogram = quantiles.histogram(
        calls, [*_GROUP_KEY, "still_in_port"], "turnaround", **traffic_metrics
    )
    totals = {name: f"sum({name})" for name in traffic_metrics}
    median = quantiles.median("IF(still_in_port, NULL, turnaround)")
    return histogram.groupBy(*_GROUP_KEY).agg(
        *named(**totals, median_turnaround=median)
    )
