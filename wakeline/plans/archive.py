"""Clean, count and profile the reports in the daily archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.clean import DEFAULT_YEARS, in_years, write_clean, write_quarantine
from wakeline.operators import cleaning, explore
from wakeline.plans.inputs import read_reports
from wakeline.quality import reports as quality
from wakeline.schemas import EVENT_FIELDS
from wakeline.sources.scratch import create_scratch_folder


def _read_reports_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.empty_to_null(read_reports(spark, data_dir))


def input_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reports across all years."""
    return read_reports(spark, data_dir).selectExpr("count(*) AS input_rows")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of every day file."""
    return explore.head_rows(_read_reports_with_nulls(spark, data_dir))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each report's MMSI, coordinates, speed, course and heading to numeric types."""
    return cleaning.cast_numeric(_read_reports_with_nulls(spark, data_dir))


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reports that have an MMSI and both coordinates."""
    return cleaning.enforce_rule(cast_numeric(spark, data_dir), "missing_required")


def filter_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reports that have an MMSI and in-range coordinates."""
    return cleaning.enforce_rule(filter_required(spark, data_dir), "bad_coordinates")


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the reports with a negative speed."""
    return cleaning.enforce_rule(cast_numeric(spark, data_dir), "bad_speed")


def filter_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reports whose course is null or between 0 and 360."""
    return cleaning.enforce_rule(cast_numeric(spark, data_dir), "bad_course")


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed reports that pass every validation rule, across all years."""
    return cleaning.clean_positions(_read_reports_with_nulls(spark, data_dir))


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table directly from the stored reports, without intermediate CSV files."""
    reports = _read_reports_with_nulls(spark, data_dir).filter(
        in_years("file_date", DEFAULT_YEARS)
    )
    return write_clean(
        reports, f"{create_scratch_folder(spark, 'clean')}/processed"
    ).table


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batch job's input, clean and removed rows, and the violations of each rule."""
    return cleaning.cleaning_report(
        read_reports(spark, data_dir).filter(in_years("file_date", DEFAULT_YEARS))
    )


def clean_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid reports to a quarantine table, and return their event fields and the rules they violate."""
    table = write_quarantine(
        read_reports(spark, data_dir),
        f"{create_scratch_folder(spark, 'clean')}/quarantine",
    )
    return table.select("line_id", "file_date", *EVENT_FIELDS, "reasons")


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per day file: removed rows, missing or bad timestamps, date mismatches and duplicates."""
    return quality.compute_daily_quality(read_reports(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric fields before cleaning."""
    return quality.column_profile(read_reports(spark, data_dir))
