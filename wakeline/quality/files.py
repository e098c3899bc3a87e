"""Check daily files for missing days, corruption and schema drift before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.functions import named, with_columns
from wakeline.functions.text import csv_fields
from wakeline.schemas import CSV_FIELDS
from wakeline.sources.day_files import BLOCK_LINES, read_text_blocks, with_read_error
from wakeline.sources.raw_zone import archive_name, parse_file_date, download_status

MIB = 1 << 20


def audit_files(files: DataFrame, expected_files: DataFrame) -> DataFrame:
    """Check existence, size, format and readability for every file_id in ``files`` or ``expected_files``."""
    existing_files = with_read_error(files).select(
        "file_id",
        "file_name",
        *named(size_bytes="bigint(length(file_bytes))", readable="fault IS NULL"),
    )
    all_files = existing_files.join(
        expected_files.select("file_id").dropna().distinct(), "file_id", "full"
    )
    return all_files.select(
        "file_id",
        "file_name",
        *named(
            status=download_status(),
            size_bytes="size_bytes",
            size_mib=f"round(size_bytes / {MIB}, 2)",
            readable="readable IS TRUE",
        ),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each readable file's header drift and count the records whose field count differs from its header's."""
    expected_header = f"array({', '.join(map(repr, CSV_FIELDS))})"
    blocks = read_text_blocks(
        files.select("file_id", "file_name", "file_bytes")
    ).filter("fault IS NULL")
    block_stats = with_columns(blocks, lines=BLOCK_LINES).select(
        "file_id",
        *named(
            missing_fields=f"array_join(array_except({expected_header}, header), ',')",
            extra_fields=f"array_join(filter(header, name -> NOT array_contains({expected_header}, name)), ',')",
            reordered=f"array_intersect(header, {expected_header}) != array_intersect({expected_header}, header)",
            records="size(lines)",
            ragged_records=f"size(filter(lines, line -> size({csv_fields('line')}) != size(header)))",
        ),
    )
    return block_stats.groupBy(
        "file_id", "missing_fields", "extra_fields", "reordered"
    ).agg(*named(records="sum(records)", ragged_records="sum(ragged_records)"))


def build_backfill_plan(files: DataFrame) -> DataFrame:
    """List the days between each source's first and last file that have no readable file, with the file to fetch."""
    dated_files = with_columns(files, day=parse_file_date("file_name")).filter(
        "day IS NOT NULL"
    )
    daily_coverage = (
        with_read_error(dated_files)
        .groupBy("source_id", "day")
        .agg(*named(covered="max(fault IS NULL)"))
    )
    # The window sees only one row per source and day. Each row starts a range ending the day before the next file.
    range_end_expr = "coalesce(date_sub(lead(day) OVER (PARTITION BY source_id ORDER BY day), 1), day)"
    date_ranges = daily_coverage.select(
        "source_id", "covered", *named(filed="day", until=range_end_expr)
    )
    backfill_days = date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(until, filed))) AS later"
    )
    backfill_days = with_columns(
        backfill_days.filter("later > 0 OR NOT covered"), day="date_add(filed, later)"
    )
    return backfill_days.select(
        "source_id",
        "day",
        *named(
            year="year(day)",
            file_name=archive_name("day"),
            reason="IF(later = 0, 'unreadable', 'absent')",
        ),
    )
