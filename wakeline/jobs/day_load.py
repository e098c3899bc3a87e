"""Load reports into a table partitioned by year and day, with support for reloading a single day."""

from __future__ import annotations

import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.storage import StoragePath


class IfExists(str, Enum):
    """Action to take when the target day is already loaded."""

    OVERWRITE = "overwrite"
    FAIL = "fail"
    SKIP = "skip"


class DayExistsError(FileExistsError):
    """Raised when the day is already loaded and the mode is ``IfExists.FAIL``."""


def load_days(reports: DataFrame, table_path: str) -> None:
    """Write reports partitioned by ``year`` and ``file_date``, overwriting only the partitions in the input.

    A partition's existing files stay in place until the new ones are fully written.
    """
    rebalanced = reports.withColumn("year", F.year("file_date")).hint(
        "rebalance", "file_date"
    )
    writer = rebalanced.write.partitionBy("year", "file_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_path
    )


def load_day(
    reports: DataFrame,
    table_path: str,
    day: datetime.date,
    if_exists: IfExists = IfExists.OVERWRITE,
) -> str:
    """Write all ``reports`` to the partition for ``day``. Return ``loaded``, ``replaced`` or ``skipped``."""
    if_exists = IfExists(if_exists)
    partition_dir = StoragePath(
        reports.sparkSession,
        f"{table_path}/year={day.year}/file_date={day.isoformat()}",
    )
    partition_exists = partition_dir.exists()
    if partition_exists and if_exists is IfExists.FAIL:
        raise DayExistsError(f"{day} is already loaded in {table_path}")
    if partition_exists and if_exists is IfExists.SKIP:
        return "skipped"
    if reports.isEmpty():
        # Dynamic overwrite only replaces partitions that receive rows, so write an empty partition directly.
        reports.drop("year", "file_date").write.mode("overwrite").parquet(
            partition_dir.path
        )
    else:
        load_days(reports.withColumn("file_date", F.lit(day)), table_path)
    return "replaced" if partition_exists else "loaded"
