"""Clean daily files incrementally as they arrive, without reprocessing the whole archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from wakeline.functions.rules import IS_CLEAN
from wakeline.operators.cleaning import cast_numeric, cleaning_counts
from wakeline.schemas import CSV_SCHEMA
from wakeline.sources.csv_archive import (
    CSV_OPTIONS,
    stream_day_files,
    with_line_numbers,
)
from wakeline.sources.storage import StoragePath, escape_glob
from wakeline.streaming.runtime import StreamJob, table_path

logger = logging.getLogger(__name__)

_COMPRESSED = ".zst"


def _deduplicate_day_files(
    spark: SparkSession, files: dict[str, str], root: str, batch_id: int
) -> list[str]:
    """Return the paths to read, keeping one copy per daily file. ``files`` maps each path to its daily file.

    As in the batch job, the uncompressed copy takes precedence, unless the compressed copy was selected before it
    arrived. Each batch first persists the compressed files selected so far, which makes retries deterministic.
    """
    state_file = StoragePath(spark, f"{root}/compressed/{batch_id}.json")
    if not state_file.exists():
        previous_state = (
            StoragePath(spark, f"{root}/compressed/{batch_id - 1}.json").read_json()
            if batch_id
            else []
        )
        compressed = {file for file in files.values() if file.endswith(_COMPRESSED)}
        compressed_only = {
            file
            for file in compressed
            if not StoragePath(spark, file.removesuffix(_COMPRESSED)).exists()
        }
        state_file.write_json(sorted(compressed_only.union(previous_state)))
    selected_archives = set(state_file.read_json())

    def should_ingest(file: str) -> bool:
        return (
            file in selected_archives
            if file.endswith(_COMPRESSED)
            else file + _COMPRESSED not in selected_archives
        )

    return [escape_glob(path) for path, file in files.items() if should_ingest(file)]


def start_file_cleaning(
    spark: SparkSession,
    raw_root: str,
    root: str,
    schema: str = CSV_SCHEMA,
    multiline: bool = False,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Clean each new daily file, plain or compressed, with the batch job's rules and append it to a Parquet table.

    The table is partitioned by ``batch``, and a retried batch overwrites its own partition. The job fails if a file's
    header does not match ``schema``.
    """

    def clean_batch(files: DataFrame, batch_id: int) -> None:
        # Safe to collect: one row per file, no more than the file source has already listed.
        if paths := _deduplicate_day_files(
            spark, dict(files.collect()), root, batch_id
        ):
            reports = (
                spark.read.schema(schema)
                .options(**CSV_OPTIONS, multiLine=multiline)
                .csv(paths)
            )
            observation = Observation()
            cleaned = (
                cast_numeric(with_line_numbers(reports))
                .observe(observation, *cleaning_counts())
                .filter(IS_CLEAN)
            )
            cleaned.write.mode("overwrite").parquet(
                f"{table_path(root)}/batch={batch_id}"
            )
            logger.info("Batch %d: %s", batch_id, observation.get)

    return StreamJob(every).each_batch(
        stream_day_files(spark, raw_root, files_per_batch), root, clean_batch
    )


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Read the output table of :func:`start_file_cleaning` under ``root``. Requires at least one ingested file."""
    return spark.read.parquet(escape_glob(table_path(root))).drop("batch")
