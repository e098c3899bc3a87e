"""Multi-vessel traffic queries: density, fleets, zones, encounters and collision risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import encounters, traffic, zones
from wakeline.plans.inputs import (
    read_detailed_fixes,
    read_fixes,
    read_ports,
    read_reports,
)
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table


def traffic_density_grid(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Compute fix counts, vessel counts, vessel-hours and mean speed per 0.1-degree grid cell."""
    return traffic.build_density_grid(read_fixes(spark, data_dir, fixes))


def fleet_traffic_rollup(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Report traffic by day and vessel group, with subtotals and a grand total."""
    return traffic.build_fleet_rollup(
        traffic.with_vessel_group(read_detailed_fixes(spark, data_dir, fixes))
    )


def approx_distinct_vessels(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Materialize cardinality sketches per cell and day, then estimate daily and weekly distinct vessel counts."""
    sketches = traffic.build_vessel_sketches(read_fixes(spark, data_dir, fixes))
    return traffic.estimate_distinct_vessels(materialize(sketches, "sketches"))


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Compute approximate speed quantiles of moving vessels per cell and vessel group."""
    return traffic.compute_speed_quantiles(
        traffic.with_vessel_group(read_detailed_fixes(spark, data_dir, fixes))
    )


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: MMSIs with a disproportionate share of the raw archive's reports."""
    return traffic.find_heavy_hitters(read_reports(spark, data_dir))


def zone_visits(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Find each vessel's visits to polygon zones, with entry, exit and dwell time."""
    return zones.zone_visits(
        read_fixes(spark, data_dir, fixes), read_table(spark, data_dir, "sea_zones")
    )


def zone_speeding(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Report each vessel's compliance with zone speed limits."""
    return zones.summarize_zone_speeding(
        read_fixes(spark, data_dir, fixes), read_table(spark, data_dir, "sea_zones")
    )


def vessel_encounters(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Find pairs of vessels that stayed close together at sea for at least 30 minutes."""
    return encounters.vessel_encounters(
        read_fixes(spark, data_dir, fixes), read_ports(spark, data_dir)
    )


def encounter_groups(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Group vessels into connected components of the at-sea encounter graph."""
    return encounters.find_encounter_groups(vessel_encounters(spark, data_dir, fixes))


def collision_risk(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Detect when two moving vessels had an unsafe projected closest point of approach (CPA)."""
    return encounters.detect_collision_risks(read_fixes(spark, data_dir, fixes))
