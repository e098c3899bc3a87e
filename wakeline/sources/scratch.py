"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession

from wakeline.functions import named
from wakeline.sources.storage import OwnedPath, StoragePath, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="wakeline-")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_root()


def _create_scratch_dir(spark: SparkSession, label: str) -> OwnedPath:
    scratch_dir = StoragePath(spark, _shared_root(spark)).new_folder(
        f"wakeline-{label}"
    )
    scratch_dir.remove_at_exit()
    return scratch_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return _create_scratch_dir(spark, label).path


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _write_with_metric(
    rows: DataFrame, path: str, measure: str
) -> tuple[DataFrame, int | float]:
    observation = Observation()
    materialized = _store(
        rows.observe(observation, *named(measure=f"coalesce({measure}, 0)")), path
    )
    return materialized, observation.get["measure"]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating lineage and giving the planner its size."""
    return _store(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_with_metric(
    rows: DataFrame, label: str, measure: str = "count(*)"
) -> tuple[DataFrame, int | float]:
    """Like :func:`materialize`, but also compute the ``measure`` aggregate in the same pass (0 for empty input)."""
    return _write_with_metric(
        rows, create_scratch_folder(rows.sparkSession, label), measure
    )


class Workspace:
    """Context manager that deletes its scratch tables on exit. Results used afterwards must not depend on them."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = _create_scratch_dir(spark, label)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but scoped to this workspace."""
        return _store(rows, self._folder.new_folder(label).path)

    def store_measured(
        self, rows: DataFrame, label: str, measure: str = "count(*)"
    ) -> tuple[DataFrame, int | float]:
        """Like :func:`materialize_with_metric`, but scoped to this workspace."""
        return _write_with_metric(rows, self._folder.new_folder(label).path, measure)
