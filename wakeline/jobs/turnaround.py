"""Build the waiting and turnaround time report from a raw zone, persisting intermediate tables for reuse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wakeline.analytics.turnaround import compute_port_turnaround
from wakeline.jobs.clean import DEFAULT_YEARS, clean_archive
from wakeline.jobs.fixes import read_stored_fixes, write_fixes
from wakeline.sources.storage import escape_glob
from wakeline.sources.tables import replace_table

STAGES = ("processed", "fixes", "report")


def report_turnaround(
    raw_root: str,
    ports: DataFrame,
    output_root: str,
    years: Iterable[int] = DEFAULT_YEARS,
    first_stage: str = STAGES[0],
    multiline: bool = False,
) -> DataFrame:
    """Run ``STAGES`` starting at ``first_stage``, writing each to a table under ``output_root``, and return the report.

    Each stage reads only the persisted output of the previous one.
    """
    spark = ports.sparkSession
    stages = STAGES[STAGES.index(first_stage) :]
    if "processed" in stages:
        clean_archive(spark, raw_root, f"{output_root}/processed", years, multiline)
    if "fixes" in stages:
        write_fixes(
            spark.read.parquet(escape_glob(f"{output_root}/processed")),
            f"{output_root}/fixes",
        )
    return replace_table(
        compute_port_turnaround(
            read_stored_fixes(spark, f"{output_root}/fixes"), ports
        ),
        f"{output_root}/report",
    )
