"""Validate, land and read downloaded day files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import landing
from wakeline.jobs.day_audit import PublishedDays
from wakeline.quality import files as quality
from wakeline.schemas import EVENT_FIELDS
from wakeline.sources import day_files
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_files")


def _read_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_requests")


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every downloaded or requested file for existence, size, format and readability."""
    return quality.audit_files(
        _files(spark, data_dir), _read_load_requests(spark, data_dir)
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header and row structure with the expected schema."""
    return quality.detect_header_drift(_files(spark, data_dir))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days missing from each source's archive."""
    return quality.build_backfill_plan(_files(spark, data_dir))


def csv_zstd_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable Zstandard day files into one table, with the CSV fields as strings."""
    return day_files.read_records(
        _files(spark, data_dir).filter(day_files.IS_ARCHIVE).drop("source_id")
    )


def day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one file for each day requested by a run configuration."""
    requested_files = day_files.select_requested_files(
        _files(spark, data_dir), _read_load_requests(spark, data_dir)
    )
    files_with_year = requested_files.selectExpr(
        "source_id", "year(day) AS year", "day", "file_id", "file_name", "file_bytes"
    )
    return day_files.read_records(files_with_year, (*EVENT_FIELDS, "heading"))


def raw_day_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the requested files in empty raw zones, and report the outcome of each request."""
    zones_root = f"{create_scratch_folder(spark, 'landing')}/zones"
    return landing.land_files(
        _read_load_requests(spark, data_dir), _files(spark, data_dir), zones_root
    )


def historical_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, land, decompress and clean the requested files, and return the processed table."""
    root = create_scratch_folder(spark, "history")
    return landing.ingest_history(
        _read_load_requests(spark, data_dir), _files(spark, data_dir), root
    ).cleaning.table


def day_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid day file by overwriting its day, reject the rest, and return the audit log of changes."""
    published_days = PublishedDays(spark, create_scratch_folder(spark, "published"))
    published_days.publish(_files(spark, data_dir))
    return published_days.audit.read()
