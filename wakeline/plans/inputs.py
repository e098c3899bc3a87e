"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.fixes import (
    DETAIL_COLUMNS,
    FIX_KEY,
    extract_detailed_fixes,
    extract_fixes,
)
from wakeline.jobs.fixes import read_stored_fixes
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reports from the daily archive."""
    return read_table(spark, data_dir, "daily_reports")


def read_fixes(
    spark: SparkSession, data_dir: str, fixes_path: str | None = None
) -> DataFrame:
    """Read the fixes stored at ``fixes_path``, or extract them from the daily archive if no path is given."""
    return (
        read_stored_fixes(spark, fixes_path).drop(*DETAIL_COLUMNS)
        if fixes_path
        else extract_fixes(read_reports(spark, data_dir))
    )


def read_detailed_fixes(
    spark: SparkSession, data_dir: str, fixes_path: str | None = None
) -> DataFrame:
    """Read fixes as :func:`read_fixes` does, including the vessel name, type and status."""
    return (
        read_stored_fixes(spark, fixes_path)
        if fixes_path
        else extract_detailed_fixes(read_reports(spark, data_dir))
    )


def materialize_positions(
    spark: SparkSession, data_dir: str, fixes_path: str | None = None
) -> DataFrame:
    """Return fix keys and coordinates from a materialized table, for queries that scan them more than once."""
    positions = read_fixes(spark, data_dir, fixes_path).select(
        *FIX_KEY, "longitude", "latitude"
    )
    return positions if fixes_path else materialize(positions, "fixes")


def read_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ports table."""
    return read_table(spark, data_dir, "ports")
