"""Port calls, the voyages between them, and the resulting voyage network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY, TRACK_SPEC, with_continuous_leg
from wakeline.analytics.tracks import RUN_SECONDS
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import DAY, HOUR, period_number, seconds_between
from wakeline.operators import graphs, quantiles
from wakeline.operators.components import connected_components
from wakeline.operators.sequences import CUMULATIVE_FRAME, find_runs
from wakeline.operators.spatial import with_port
from wakeline.sources.scratch import materialize

MIN_CALL_SECONDS = 1_800
ANCHORAGE_CELLS_PER_DEGREE = 50

ROUTE_KEY = ["from_port", "to_port"]


def port_calls(
    fixes: DataFrame, ports: DataFrame | None, carry: Sequence[str] = ()
) -> DataFrame:
    """Find stays of at least 30 minutes in one port. A single fix elsewhere ends a call; a reporting gap doesn't.

    The columns in ``carry`` are taken from the call's first fix. Pass None for ``ports`` if the fixes already have a
    ``port_id`` from :func:`with_port`.
    """
    fixes_with_port = (
        fixes
        if ports is None
        else with_port(fixes.select(*FIX_KEY, *geo.ROW_POSITION, *carry), ports)
    )
    is_call = f"port_id IS NOT NULL AND {RUN_SECONDS} >= {MIN_CALL_SECONDS}"
    calls = find_runs(
        fixes_with_port, TRACK_SPEC, same=["port_id"], ends=carry, keep=is_call
    )
    return calls.select(
        "mmsi",
        "port_id",
        *named(
            arrival="first_base_date_time",
            departure="last_base_date_time",
            seconds=RUN_SECONDS,
            fixes="members",
            still_in_port="is_last",
            **{name: f"first_{name}" for name in carry},
        ),
    )


def passages(calls: DataFrame) -> DataFrame:
    """Pair each vessel's consecutive calls at different ports, returning origin, destination, times and duration."""
    # Skew is bounded: calls last at least 30 minutes and never overlap, so even a placeholder id has at most 48 a day.
    window = "OVER (PARTITION BY mmsi ORDER BY arrival)"
    pairs = with_columns(
        calls, to_port=f"lead(port_id) {window}", next_arrival=f"lead(arrival) {window}"
    )
    return pairs.filter("to_port != port_id").select(
        "mmsi",
        *named(from_port="port_id"),
        "to_port",
        "departure",
        *named(
            arrival="next_arrival", seconds=seconds_between("departure", "next_arrival")
        ),
    )


def by_day(periods: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each period into one row per UTC day that it overlaps, with the day number as ``block``."""
    day_numbers = (
        f"sequence({period_number(start_col, DAY)}, {period_number(end_col, DAY)})"
    )
    return periods.selectExpr("*", f"explode({day_numbers}) AS block")


def port_voyages(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return passages with the distance sailed along continuous legs and whether the track is ``unbroken``.

    The fixes are scanned twice, so they should be materialized.
    """
    voyages = passages(port_calls(fixes, ports))
    legs = with_continuous_leg(fixes).withColumnRenamed("seconds", "tracked")
    voyage_legs = legs.join(
        by_day(voyages, "departure", "arrival"), ["mmsi", "block"]
    ).filter("base_date_time >= departure AND base_date_time < arrival")
    return voyage_legs.groupBy(*voyages.columns).agg(
        *named(distance_nm="sum(distance_nm)", unbroken="sum(tracked) = seconds")
    )


def _compute_median_durations(voyages: DataFrame) -> DataFrame:
    durations = quantiles.histogram(voyages, ROUTE_KEY, "seconds")
    return durations.groupBy(*ROUTE_KEY).agg(
        *named(median_seconds=quantiles.median("seconds"))
    )


def compute_port_flows(voyages: DataFrame) -> DataFrame:
    """Compute the origin-destination matrix: traffic and median passage time per route, ranked within each origin."""
    voyages = materialize(voyages.select("mmsi", *ROUTE_KEY, "seconds"), "voyages")
    traffic = voyages.groupBy(*ROUTE_KEY).agg(
        *named(voyages="count(*)", vessels="count(DISTINCT mmsi)")
    )
    return with_columns(
        traffic.join(_compute_median_durations(voyages), ROUTE_KEY),
        share="voyages / sum(voyages) OVER (PARTITION BY from_port)",
        destination_rank="row_number() OVER (PARTITION BY from_port ORDER BY voyages DESC, to_port)",
    )


def compute_port_occupancy(calls: DataFrame) -> DataFrame:
    """Compute arrivals, departures, peak concurrent vessels and vessel-hours per port and day.

    Occupancy changes are pre-aggregated per second, so the running count covers at most 86,402 rows per port and day.
    """
    daily_calls = with_columns(
        by_day(calls, "arrival", "departure"),
        since=f"greatest(unix_seconds(arrival), block * {DAY})",
        until=f"least(unix_seconds(departure), (block + 1) * {DAY})",
        arrives=f"int({period_number('arrival', DAY)} = block)",
        departs=f"int({period_number('departure', DAY)} = block AND NOT still_in_port)",
    )
    changes = daily_calls.selectExpr(
        "port_id",
        "block",
        "stack(2, since, 1, arrives, departs, until - since, until + 1, -1, 0, 0, 0L) "
        "AS (second, change, arrivals, departures, seconds)",
    )
    sums = {
        name: f"sum({name})" for name in ("change", "arrivals", "departures", "seconds")
    }
    running_count = f"sum(change) OVER (PARTITION BY port_id, block ORDER BY second {CUMULATIVE_FRAME})"
    occupancy = with_columns(
        changes.groupBy("port_id", "block", "second").agg(*named(**sums)),
        present=running_count,
    )
    report_cols = named(
        day="date_from_unix_date(int(block))",
        arrivals="sum(arrivals)",
        departures="sum(departures)",
        peak_vessels="max(present)",
        vessel_hours=f"sum(seconds) / {HOUR}",
    )
    return occupancy.groupBy("port_id", "block").agg(*report_cols).drop("block")


def rank_ports(voyages: DataFrame) -> DataFrame:
    """Score each port in the voyage network using PageRank weighted by voyage count."""
    ranks = graphs.page_rank(
        voyages.groupBy(*ROUTE_KEY).count().toDF("origin", "target", "weight")
    )
    return ranks.select(
        *named(
            port_id="node",
            score="score",
            voyages_in="bigint(weight_in)",
            voyages_out="bigint(weight_out)",
        )
    )


def find_fastest_routes(voyages: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths between ports, weighting each observed route by its median passage time."""
    routes = graphs.shortest_routes(
        _compute_median_durations(voyages).toDF("origin", "target", "weight")
    )
    return routes.select(
        *named(
            from_port="origin",
            to_port="target",
            seconds="cost",
            hops="hops",
            direct_seconds="direct",
        )
    )


def cluster_anchorages(stops: DataFrame, ports: DataFrame) -> DataFrame:
    """Cluster adjacent grid cells in which vessels stop outside ports."""
    grid_width = 360 * ANCHORAGE_CELLS_PER_DEGREE
    grid_height = 2 * 180 * ANCHORAGE_CELLS_PER_DEGREE

    def node_id_expr(dx: int, dy: int) -> str:
        return (
            f"bigint(pmod(cell_x + {dx}, {grid_width})) * {grid_height} + cell_y + {dy}"
        )

    stops_outside_ports = with_port(stops, ports).filter("port_id IS NULL")
    visits = stops_outside_ports.groupBy(
        *named(**geo.grid_cell(ANCHORAGE_CELLS_PER_DEGREE)), "mmsi"
    ).agg(*named(stops="count(*)", stop_seconds="sum(seconds)"))
    visits = materialize(with_columns(visits, node=node_id_expr(0, 0)), "stops")

    # Each cell is linked to itself and to half of its neighbours; the other half link back to it.
    neighbour_ids = ", ".join(
        node_id_expr(*offset) for offset in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = visits.selectExpr(
        "node AS cell", f"explode(array({neighbour_ids})) AS node"
    ).distinct()
    edges = edges.join(visits.select("node").distinct(), "node")
    clusters = (
        visits.join(connected_components(edges, "cell", "node"), "node")
        .groupBy("component")
        .agg(
            *named(
                corner="min(struct(cell_x, cell_y))",
                cells="count(DISTINCT cell_x, cell_y)",
                stops="sum(stops)",
                vessels="count(DISTINCT mmsi)",
                stop_seconds="sum(stop_seconds)",
            )
        )
    )
    return clusters.select("corner.*", "cells", "stops", "vessels", "stop_seconds")
