"""Subcommands for the batch jobs."""

from __future__ import annotations

import datetime
from argparse import Namespace

from pyspark.sql import SparkSession

from wakeline.analytics.traffic import estimate_distinct_vessels, build_vessel_sketches
from wakeline.cli.options import (
    IF_EXISTS_OPTION,
    OUTPUT_OPTION,
    REPORT_OPTIONS,
    TOPIC_OPTIONS,
    command,
    write_or_show,
    option,
    read_input_reports,
    resolve_topic,
)
from wakeline.jobs import day_load, landing, turnaround
from wakeline.jobs.clean import DEFAULT_YEARS, clean_archive, write_quarantine
from wakeline.jobs.compaction import compact_valid_table
from wakeline.jobs.day_audit import PublishedDays
from wakeline.jobs.fixes import read_stored_fixes, write_fixes
from wakeline.jobs.merge import MergedPositions
from wakeline.jobs.publish import publish_reports, replay_day_files
from wakeline.jobs.registry import VesselRegistry
from wakeline.quality.files import audit_files
from wakeline.sources.csv_archive import CSV_OPTIONS, read_archive
from wakeline.sources.day_files import read_files
from wakeline.sources.tables import read_table, table_path
from wakeline.sources.topics import FolderTopic

_YEARS = option(
    "--years", "the years to process", type=int, nargs="+", default=DEFAULT_YEARS
)
_FILES = option("files", "downloaded day files", nargs="+")
_RAW_ROOT = option("--input", "raw zone with a folder of CSV day files per year")


@command(_FILES)
def audit(spark: SparkSession, args: Namespace) -> int:
    """Check the existence, size and format of day files; fail if any is invalid or unreadable."""
    report = audit_files(
        read_files(spark, args.files), spark.range(len(args.files)).toDF("file_id")
    )
    results = report.orderBy("file_id").collect()
    for path, row in zip(args.files, results):
        print(
            f"{path}: {row.status}, {row.size_mib or 0:.2f} MiB, {'readable' if row.readable else 'unreadable'}"
        )
    return 0 if all(row.status == "ok" and row.readable for row in results) else 1


@command(
    option("file", "the downloaded day file"),
    option("--zones", "folder with a raw zone per source"),
    option("--source", "id of the source", type=int, default=0),
    option(
        "--year",
        "the year wanted; by default that of the date, or 2024",
        type=int,
        default=None,
    ),
    option(
        "--date", "the day wanted, as yyyy-MM-dd; by default 1 January", default=None
    ),
    IF_EXISTS_OPTION,
)
def land(spark: SparkSession, args: Namespace) -> int:
    """Validate a downloaded day file and land it in its source's raw zone."""
    result = landing.land_day(
        spark, args.file, args.zones, args.year, args.date, args.if_exists, args.source
    ).first()
    print(result.outcome, result.path or "")
    return 0 if result.outcome in ("landed", "replaced", "skipped") else 1


@command(
    option("--data", "folder with the tables load_requests and day_files"),
    option("--root", "folder for the raw zones and the processed table"),
    _YEARS,
)
def history(spark: SparkSession, args: Namespace) -> None:
    """Land the files for all load requests, then clean the data in the raw zones."""
    requests = read_table(spark, args.data, "load_requests")
    files = read_table(spark, args.data, "day_files")
    result = landing.ingest_history(requests, files, args.root, args.years)
    result.landing.groupBy("outcome").count().show()
    result.unreadable.groupBy("fault").count().show(truncate=False)


@command(
    option("--data", "folder with the table day_files"),
    option("--root", "folder for the processed table and the audit table"),
)
def publish_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite days in the processed table with new deliveries that pass validation, and log every outcome."""
    published_days = PublishedDays(spark, args.root)
    published_days.publish(read_table(spark, args.data, "day_files"))
    published_days.audit.read().groupBy("outcome").count().show()


@command(
    _RAW_ROOT,
    option("--output", "the processed table to replace"),
    _YEARS,
    option(
        "--infer-types",
        "also type the columns that cleaning leaves as text",
        action="store_true",
    ),
    option(
        "--multiline", "allow line breaks within quoted values", action="store_true"
    ),
    option("--by-day", "partition the table by file_date", action="store_true"),
)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV day files into one typed, range-checked Parquet table."""
    clean_archive(
        spark,
        args.input,
        args.output,
        args.years,
        args.multiline,
        args.infer_types,
        args.by_day,
    )


@command(*REPORT_OPTIONS, option("--output", "the quarantine table to replace"))
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the reports rejected by cleaning to a quarantine table, with the rules they violate."""
    write_quarantine(read_input_reports(spark, args), args.output)


@command(
    option("file", "the CSV file of the day, plain or compressed"),
    option("--table", "the table laid out by year and day"),
    option("--date", "the day, as yyyy-MM-dd", type=datetime.date.fromisoformat),
    IF_EXISTS_OPTION,
)
def load_day(spark: SparkSession, args: Namespace) -> None:
    """Load or reload one daily partition of a table, leaving the other partitions unchanged."""
    print(
        day_load.load_day(
            spark.read.options(**CSV_OPTIONS).csv(args.file),
            args.table,
            args.date,
            args.if_exists,
        )
    )


@command(_RAW_ROOT, option("--data", "the data folder"))
def import_archive(spark: SparkSession, args: Namespace) -> None:
    """Import CSV day files into a data folder's daily_reports table, for use by the named queries."""
    read_archive(spark, args.input, numbered=True).write.parquet(
        table_path(args.data, "daily_reports")
    )


@command(*REPORT_OPTIONS, *TOPIC_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish reports to the event topic as JSON events."""
    publish_reports(read_input_reports(spark, args), resolve_topic(args))


@command(
    _FILES,
    *TOPIC_OPTIONS,
    option(
        "--max-records", "send only each file's first records", type=int, default=None
    ),
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish compressed day files to the event topic, skipping unreadable files."""
    replay_day_files(
        read_files(spark, args.files), resolve_topic(args), args.max_records, share=True
    )


@command(
    option("--table", "the valid table of an ingest job"),
    option("--output", "the compacted table to replace"),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the valid table into a small number of files per event day."""
    compact_valid_table(spark.read.parquet(args.table), args.output)


@command(*REPORT_OPTIONS, option("--output", "the table of fixes to replace"))
def fixes(spark: SparkSession, args: Namespace) -> None:
    """Build the fixes table, with one clean, timestamped position per vessel and second."""
    write_fixes(read_input_reports(spark, args), args.output)


@command(
    _RAW_ROOT,
    option("--ports", "the Parquet table of ports"),
    option("--root", "folder for the tables processed, fixes and report"),
    option(
        "--first-stage",
        "the first table to write anew",
        choices=turnaround.STAGES,
        default="processed",
    ),
    _YEARS,
)
def port_turnaround(spark: SparkSession, args: Namespace) -> None:
    """Build a report of wait and turnaround times per port and vessel group from CSV day files."""
    turnaround.report_turnaround(
        args.input,
        spark.read.parquet(args.ports),
        args.root,
        args.years,
        args.first_stage,
    )


@command(option("--fixes", "the stored table of fixes"), OUTPUT_OPTION)
def sketches(spark: SparkSession, args: Namespace) -> None:
    """Build HyperLogLog sketches of the vessels per cell and day, mergeable over any period."""
    write_or_show(build_vessel_sketches(read_stored_fixes(spark, args.fixes)), args)


@command(option("--sketches", "the stored table of sketches"), OUTPUT_OPTION)
def estimate(spark: SparkSession, args: Namespace) -> None:
    """Estimate each cell's distinct vessels per day and week from stored sketches."""
    write_or_show(estimate_distinct_vessels(spark.read.parquet(args.sketches)), args)


@command(*REPORT_OPTIONS, option("--table", "the stored registry"), OUTPUT_OPTION)
def registry(spark: SparkSession, args: Namespace) -> None:
    """Merge day files into the vessel registry."""
    vessel_registry = VesselRegistry(spark, args.table)
    vessel_registry.merge(read_input_reports(spark, args))
    write_or_show(vessel_registry.read(), args)


@command(*REPORT_OPTIONS, option("--table", "the stored table of merged positions"))
def merge_reports(spark: SparkSession, args: Namespace) -> None:
    """Merge day files into the positions table, keyed by vessel and second."""
    MergedPositions(spark, args.table).merge_reports(read_input_reports(spark, args))


@command(
    option("--input", "folder of topic messages"),
    option("--table", "the stored table of merged positions"),
)
def merge_messages(spark: SparkSession, args: Namespace) -> None:
    """Merge topic messages into the positions table, keyed by vessel and second."""
    MergedPositions(spark, args.table).merge_messages(
        FolderTopic(args.input).read(spark)
    )
