"""Port queries: calls, voyages, congestion, the voyage network and anchorages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import ports, tracks
from wakeline.analytics.fixes import FIX_KEY
from wakeline.operators.spatial import with_nearest_port
from wakeline.plans.inputs import read_fixes, read_ports, materialize_positions


def nearest_port(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Return each fix's nearest port, the distance to it and whether the fix is inside that port."""
    fixes_with_port = with_nearest_port(
        materialize_positions(spark, data_dir, fixes), read_ports(spark, data_dir)
    )
    return fixes_with_port.select(*FIX_KEY, "port_id", "distance_nm", "in_port")


def port_calls(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Aggregate fixes into port calls with arrival, departure and time in port."""
    return ports.port_calls(
        read_fixes(spark, data_dir, fixes), read_ports(spark, data_dir)
    )


def port_voyages(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Reconstruct each vessel's voyages from port to port, with duration and distance sailed."""
    return ports.port_voyages(
        materialize_positions(spark, data_dir, fixes), read_ports(spark, data_dir)
    )


def port_flows(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Build the origin-destination matrix, with median passage times and each port's top destinations."""
    return ports.compute_port_flows(ports.passages(port_calls(spark, data_dir, fixes)))


def port_occupancy(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Compute each port's daily arrivals, departures, peak occupancy and vessel-hours."""
    return ports.compute_port_occupancy(port_calls(spark, data_dir, fixes))


def port_rank(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Rank ports by their importance in the voyage network."""
    return ports.rank_ports(ports.passages(port_calls(spark, data_dir, fixes)))


def port_fastest_routes(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Find the fastest route between each pair of ports using observed passages."""
    return ports.find_fastest_routes(ports.passages(port_calls(spark, data_dir, fixes)))


def anchorage_clusters(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Identify anchorages by clustering vessel stops outside ports."""
    stops = tracks.vessel_stops(read_fixes(spark, data_dir, fixes))
    return ports.cluster_anchorages(stops, read_ports(spark, data_dir))
