"""Read and write plain Parquet tables. Tables in a data directory are stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakeline.schemas import TABLE_SCHEMAS
from wakeline.sources.scratch import Workspace
from wakeline.sources.storage import StoragePath, escape_glob

# Stored tables avoid SQL keywords as column names, while jobs use the same names as the broker.
LINEAGE_COLUMN_MAPPING = {"partition_no": "partition", "offset_no": "offset"}

# Maximum micro-batch size when processing a backlog, unless a file count limit is given.
MAX_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS``."""
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )
    return table.withColumnsRenamed(LINEAGE_COLUMN_MAPPING)


def build_file_stream_reader(
    spark: SparkSession, schema: str | StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build the reader used by all file streams. It reads new files of any age in bounded micro-batches."""
    rate_limit = (
        {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        if files_per_batch is None
        else {"maxFilesPerTrigger": files_per_batch}
    )
    # By default Spark ignores files a week older than the newest, which would skip late-arriving exports.
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **rate_limit)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new Parquet files, as a stream."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"There is nothing to follow at {path}")
    reader = build_file_stream_reader(spark, schema, files_per_batch).option(
        "recursiveFileLookup", True
    )
    # The streaming file source accepts a single file only if its path is a glob pattern.
    parent, sep, name = escape_glob(path.rstrip("/")).rpartition("/")
    pattern = "{" + name.replace(",", r"\,") + "}"
    return reader.parquet(parent + sep + pattern).withColumnsRenamed(
        LINEAGE_COLUMN_MAPPING
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def _check_replaceable(
    df: DataFrame, table_dir: StoragePath, content_prefix: str
) -> None:
    """Raise if the directory contains anything but a table with the same layout, or is an input of ``df``."""
    names = [entry.name for entry in table_dir.entries()]
    if unexpected := [
        name
        for name in names
        if not name.startswith((content_prefix, "_SUCCESS", "_temporary", "."))
    ]:
        raise ValueError(
            f"{table_dir.path} holds {unexpected[0]}; give the table a folder of its own"
        )
    path_prefix = unquote(urlsplit(table_dir.uri).path) + "/"
    if names and any(
        unquote(urlsplit(file).path).startswith(path_prefix) for file in df.inputFiles()
    ):
        raise ValueError(
            f"{table_dir.path} is also the input; give the table a folder of its own"
        )


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    rows_per_file: int = 0,
    check: Callable[[DataFrame], None] = lambda _: None,
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` with ``df`` and return the new table.

    An existing table is left untouched until all new rows are staged on shared storage and ``check`` passes without
    raising, so invalid input can't destroy it.
    """
    spark = df.sparkSession
    table_dir = StoragePath(df.sparkSession, path)
    _check_replaceable(df, table_dir, f"{partition_by}=" if partition_by else "part-")

    def overwrite(output: DataFrame) -> DataFrame:
        writer = output.write.mode("overwrite").options(
            partitionOverwriteMode="static", maxRecordsPerFile=rows_per_file
        )
        writer.parquet(path, partitionBy=partition_by)
        return (
            spark.read.schema(df.schema)
            .parquet(escape_glob(path))
            .select(*(f"`{c}`" for c in df.columns))
        )

    if not table_dir.entries():
        table = overwrite(df)
        check(table)
        return table
    with Workspace(spark, "replacement") as workspace:
        staged = workspace.store(df, "rows")
        check(staged)
        return overwrite(staged)
