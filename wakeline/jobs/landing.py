"""Validate downloaded daily files, land them in each source's raw zone, and process the landed data."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import named, with_columns
from wakeline.jobs.clean import DEFAULT_YEARS, CleaningRun, in_years, write_clean
from wakeline.jobs.day_load import IfExists
from wakeline.schemas import TABLE_SCHEMAS
from wakeline.sources import raw_zone
from wakeline.sources.day_files import read_text_blocks, read_files, parse_records
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import replace_table

logger = logging.getLogger(__name__)

_TARGET_KEY = ["source_id", "day"]

# Requests for the same path are salted across this many shards, so that heavy retries don't skew the join.
_NUM_SHARDS = 64

_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class HistoricalRun:
    """Result of a historical ingest: request outcomes, unreadable files, and the cleaning run for the other files."""

    landing: DataFrame
    unreadable: DataFrame
    cleaning: CleaningRun


def _validate_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each request's ``day`` and set its ``status`` to ``ok`` or a rejection reason."""
    modes = ", ".join(f"'{mode.value}'" for mode in IfExists)
    resolved = with_columns(
        requests, if_exists=f"coalesce(if_exists, '{IfExists.OVERWRITE.value}')"
    )
    resolved = with_columns(
        resolved,
        day=f"CASE WHEN if_exists IN ({modes}) THEN {raw_zone.resolve_run_date()} END",
    )
    file_sizes = files.select(
        "file_id", "file_name", *named(size_bytes="length(file_bytes)")
    )
    status = f"IF(day IS NULL, 'bad_config', {raw_zone.download_status()})"
    return resolved.join(file_sizes, "file_id", "left").select(
        "request_id", *_TARGET_KEY, "if_exists", "file_id", *named(status=status)
    )


def plan_landing(
    requests: DataFrame, files: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Determine each request's outcome as if run in ``request_id`` order against the existing ``landed_files``.

    No sort is needed: the first valid request creates a missing path, all others find that it exists, and the last
    overwrite wins.
    """
    validated = with_columns(
        _validate_requests(requests, files),
        shard=f"pmod(xxhash64(request_id), {_NUM_SHARDS})",
    )
    candidates = validated.filter("status = 'ok'").unionByName(
        landed_files.select(*_TARGET_KEY), allowMissingColumns=True
    )
    path_writers = candidates.groupBy(*_TARGET_KEY).agg(
        *named(
            first_writer="IF(max(request_id IS NULL), NULL, min(request_id))",
            last_overwriter="max(IF(if_exists = 'overwrite', request_id, NULL))",
            shards="collect_set(shard)",
        )
    )
    joined = validated.join(
        path_writers.selectExpr("*", "explode(shards) AS shard"),
        [*_TARGET_KEY, "shard"],
        "left",
    )
    outcome_cols = named(
        path=raw_zone.archive_path("day"),
        outcome="""CASE WHEN status != 'ok' THEN status
                        WHEN request_id = first_writer THEN 'landed'
                        WHEN if_exists = 'overwrite' THEN 'replaced'
                        WHEN if_exists = 'fail' THEN 'failed'
                        ELSE 'skipped' END""",
        is_final="request_id <=> greatest(first_writer, last_overwriter)",
    )
    return joined.select("request_id", *_TARGET_KEY, *outcome_cols, "file_id")


def land_files(requests: DataFrame, files: DataFrame, zones_root: str) -> DataFrame:
    """Land the requested files under ``<zones_root>/<source_id>/raw`` and return each request's outcome.

    Only the final file for each path is written. A rejected request writes nothing and doesn't block other requests.
    """
    landed_files = raw_zone.read_raw_zones(requests.sparkSession, zones_root)
    outcomes = materialize(plan_landing(requests, files, landed_files), "landing")
    final_writes = outcomes.filter("is_final").select("file_id", *_TARGET_KEY)
    raw_zone.write_raw_zones(
        files.select("file_id", "file_bytes").join(final_writes, "file_id"), zones_root
    )
    return outcomes.drop("file_id")


def land_day(
    spark: SparkSession,
    download_path: str,
    zones_root: str,
    year: int | None = None,
    date: str | None = None,
    if_exists: IfExists = IfExists.OVERWRITE,
    source_id: int = 0,
) -> DataFrame:
    """Land the file at ``download_path`` for the day specified by ``year`` and ``date``, and return its outcome."""
    request = spark.createDataFrame(
        [(1, source_id, year, date, IfExists(if_exists).value, 0)],
        TABLE_SCHEMAS["load_requests"],
    )
    return land_files(request, read_files(spark, [download_path]), zones_root)


def ingest_history(
    requests: DataFrame,
    files: DataFrame,
    root: str,
    years: Iterable[int] = DEFAULT_YEARS,
) -> HistoricalRun:
    """Run the historical ingestion pipeline, from load requests to the processed table.

    Files land in ``<root>/zones``. Clean records for the selected years overwrite ``<root>/processed``, and
    unreadable files are listed in ``<root>/unreadable``. Both outputs come from a single read of each landed file.
    """
    spark = requests.sparkSession
    outcomes = land_files(requests, files, f"{root}/zones")
    landed_files = raw_zone.read_raw_zones(spark, f"{root}/zones").filter(
        in_years("day", years)
    )
    # Spark starts a task for every 32 files, however small. Coalescing by total size avoids most of those tasks.
    num_partitions = (
        landed_files.selectExpr("sum(size_bytes)").first()[0] or 0
    ) // _BYTES_PER_TASK
    landed_files = landed_files.drop("size_bytes").coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )

    # This collects at most one entry per file, which is smaller than the file listing Spark holds to plan the scan.
    observation = Observation()
    error_metrics = named(
        faults="to_json(collect_list(IF(fault IS NULL, NULL, struct(source_id, day, fault))))"
    )
    cleaning_run = write_clean(
        parse_records(
            read_text_blocks(landed_files).observe(observation, *error_metrics)
        ),
        f"{root}/processed",
    )
    read_errors = F.from_json(
        F.lit(observation.get["faults"]),
        "ARRAY<STRUCT<source_id: BIGINT, day: DATE, fault: STRING>>",
    )
    unreadable = replace_table(
        spark.range(1, numPartitions=1).select(F.inline(read_errors)),
        f"{root}/unreadable",
    )
    logger.info("Unreadable day files, if any, are listed in %s/unreadable", root)
    return HistoricalRun(outcomes, unreadable, cleaning_run)
