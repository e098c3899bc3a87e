"""Clean raw reports into the processed table and quarantine rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from wakeline.functions.rules import IS_CLEAN
from wakeline.operators.cleaning import (
    NUMERIC_FIELDS,
    cast_numeric,
    cleaning_counts,
    empty_to_null,
    removed_reports,
)
from wakeline.quality.reports import with_inferred_types
from wakeline.sources.csv_archive import read_archive
from wakeline.sources.tables import replace_table

logger = logging.getLogger(__name__)

DEFAULT_YEARS = (2024, 2025)


@dataclass(frozen=True)
class CleaningRun:
    """Result of a cleaning run: the processed table, the input schema and the row counts."""

    table: DataFrame
    input_schema: StructType
    counts: dict[str, int]


def in_years(date_col: str, years: Iterable[int]) -> str:
    """Build a filter for dates in the given years, using date ranges to allow predicate pushdown."""
    ranges = [
        f"{date_col} >= make_date({year}, 1, 1) AND {date_col} <= make_date({year}, 12, 31)"
        for year in map(int, years)
    ]
    return " OR ".join(ranges) or "false"


def write_clean(
    reports: DataFrame, output_path: str, by_day: bool = False
) -> CleaningRun:
    """Overwrite the processed table with the clean reports, collecting row counts in the same scan.

    ``by_day`` partitions the table by ``file_date``. Each task reads only a few days' files, so no shuffle is needed.
    """
    logger.info("Input schema: %s", reports.schema.simpleString())
    observation = Observation()
    valid_reports = (
        cast_numeric(reports).observe(observation, *cleaning_counts()).filter(IS_CLEAN)
    )
    table = replace_table(valid_reports, output_path, "file_date" if by_day else None)
    logger.info("Wrote %s: %s", output_path, observation.get)
    return CleaningRun(table, reports.schema, observation.get)


def clean_archive(
    spark: SparkSession,
    raw_root: str,
    output_path: str,
    years: Iterable[int] = DEFAULT_YEARS,
    multiline: bool = False,
    infer_types: bool = False,
    by_day: bool = False,
) -> CleaningRun:
    """Clean the daily CSV files in the selected year directories and write them to one Parquet table.

    Rows keep their ``line_id`` and ``file_date``, so track analysis can read the table directly. Columns that cleaning
    doesn't cast remain strings unless ``infer_types`` is set. ``by_day`` partitions the table by day, which enables
    partition pruning in downstream jobs.
    """
    reports = read_archive(spark, raw_root, years, multiline, numbered=True)
    if infer_types:
        string_cols = [
            name
            for name, dtype in reports.dtypes
            if dtype == "string" and name.lower() not in NUMERIC_FIELDS
        ]
        reports = with_inferred_types(reports, string_cols)
    return write_clean(reports, output_path, by_day)


def write_quarantine(reports: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the quarantine table with the rejected reports, including all fields and the rules they violate."""
    return replace_table(removed_reports(empty_to_null(reports)), output_path)
