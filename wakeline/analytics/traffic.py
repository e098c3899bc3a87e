"""Exact and sketch-based traffic aggregations by grid cell, day and vessel group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import DETAIL_COLUMNS, MOVING_KNOTS, with_continuous_leg
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import HOUR, utc_day
from wakeline.functions.rules import vessel_group
from wakeline.operators.cleaning import numeric_cast_exprs
from wakeline.sources.scratch import materialize_with_metric

CELL_KEY = ("cell_x", "cell_y")

# 2**14 registers give a standard error below 1%. Low-cardinality sketches stay well below the full size.
SKETCH_PRECISION = 14

# The relative rank error of a speed quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

HEAVY_HITTER_SHARE = 0.005

# Per-vessel partial aggregates that roll up to an exact vessel count and mean speed.
_VESSEL_AGGREGATES = {
    "fixes": "count(*)",
    "speeds": "count(sog)",
    "speed_sum": "sum(sog)",
}
_MEAN_SOG = "try_divide(sum(speed_sum), sum(speeds))"


def with_vessel_group(fixes: DataFrame) -> DataFrame:
    """Derive ``vessel_group`` from each fix's reported vessel type and drop the detail columns."""
    return with_columns(fixes, vessel_group=vessel_group("vessel_type")).drop(
        *DETAIL_COLUMNS
    )


def build_density_grid(fixes: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Aggregate fix count, distinct vessels, mean speed and vessel hours per grid cell.

    The duration of each continuous leg is attributed to the cell in which it starts.
    """
    grouped = with_continuous_leg(fixes).groupBy(
        *named(**geo.grid_cell(cells_per_degree)), "mmsi"
    )
    vessel_stats = grouped.agg(*named(**_VESSEL_AGGREGATES, seconds="sum(seconds)"))
    return vessel_stats.groupBy(*CELL_KEY).agg(
        *named(
            fixes="sum(fixes)",
            vessels="count(*)",
            mean_sog=_MEAN_SOG,
            vessel_hours=f"sum(seconds) / {HOUR}",
        )
    )


def build_fleet_rollup(fixes: DataFrame) -> DataFrame:
    """Aggregate traffic by day and vessel group, labelling subtotals and the grand total ``all``.

    Expects the output of :func:`with_vessel_group`.
    """
    keyed_fixes = with_columns(
        fixes, date=utc_day("base_date_time"), fleet="vessel_group"
    )
    vessel_stats = keyed_fixes.groupBy("date", "fleet", "mmsi").agg(
        *named(**_VESSEL_AGGREGATES)
    )
    totals = vessel_stats.cube("date", "fleet").agg(
        *named(fixes="sum(fixes)", vessels="count(DISTINCT mmsi)", mean_sog=_MEAN_SOG)
    )
    labels = named(
        day="coalesce(string(date), 'all')", vessel_group="coalesce(fleet, 'all')"
    )
    return totals.filter("fixes > 0").select(*labels, "fixes", "vessels", "mean_sog")


def build_vessel_sketches(fixes: DataFrame) -> DataFrame:
    """Count fixes and build a HyperLogLog ``sketch`` of the vessels per one-degree cell and day.

    Sketches are mergeable, so once stored they can serve longer periods or larger areas without rescanning the fixes.
    """
    grouped = fixes.groupBy(*named(**geo.grid_cell(), day=utc_day("base_date_time")))
    return grouped.agg(
        *named(fixes="count(*)", sketch=f"hll_sketch_agg(mmsi, {SKETCH_PRECISION})")
    )


def estimate_distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate each cell's distinct vessels per day and over a trailing seven-day window."""
    window = "OVER (PARTITION BY cell_x, cell_y ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    estimates = named(
        vessels_day="hll_sketch_estimate(sketch)",
        vessels_week=f"hll_sketch_estimate(hll_union_agg(sketch) {window})",
    )
    return sketches.select(*CELL_KEY, "day", "fixes", *estimates)


def compute_speed_quantiles(fixes: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 speeds of moving vessels per one-degree cell and vessel group.

    Expects the output of :func:`with_vessel_group`.
    """
    grouped = fixes.filter(f"sog >= {MOVING_KNOTS}").groupBy(
        *named(**geo.grid_cell()), "vessel_group"
    )
    cell_stats = grouped.agg(
        *named(
            fixes="count(*)",
            sog=f"percentile_approx(sog, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
        )
    )
    return cell_stats.select(
        *CELL_KEY,
        "vessel_group",
        "fixes",
        *named(p50="sog[0]", p90="sog[1]", p99="sog[2]"),
    )


def find_heavy_hitters(
    reports: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the MMSIs that account for at least ``min_share`` of all raw reports with a parseable MMSI.

    The counts are exact: tasks shuffle one partial count per MMSI, which costs no more than merging frequency sketches.
    """
    counts = reports.groupBy(*named(**numeric_cast_exprs(reports, ["mmsi"]))).agg(
        *named(reports="count(*)")
    )
    counts, total = materialize_with_metric(
        counts, "reporters", "sum(IF(mmsi IS NULL, 0, reports))"
    )
    heavy_hitters = counts.filter(
        f"mmsi IS NOT NULL AND reports >= {total} * {min_share}"
    )
    return with_columns(heavy_hitters, total_reports=f"{total}L")
