"""Materialize position fixes so that track jobs don't have to parse and deduplicate reports again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.fixes import extract_detailed_fixes
from wakeline.functions import with_columns
from wakeline.functions.clock import utc_day
from wakeline.schemas import EVENT_SCHEMA
from wakeline.sources.storage import escape_glob
from wakeline.sources.tables import replace_table

_SCHEMA = f"{EVENT_SCHEMA}, heading DOUBLE, line_id BIGINT, vessel_name STRING, vessel_type BIGINT, nav_status BIGINT"


def write_fixes(reports: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with the detailed fixes from raw or processed reports, partitioned by ``day``."""
    fixes_with_day = with_columns(
        extract_detailed_fixes(reports), day=utc_day("base_date_time")
    )
    return replace_table(
        fixes_with_day.hint("rebalance", "day"), output_path, "day"
    ).drop("day")


def read_stored_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Read the fixes written by :func:`write_fixes`. ``path`` may also point to a single day's partition."""
    return spark.read.schema(_SCHEMA).parquet(escape_glob(path)).drop("day")
