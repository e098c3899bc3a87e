"""Read and write the raw zone, which stores one unmodified download per day at ``raw/<year>/ais-<day>.csv.zst``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named
from wakeline.functions.text import parse_strict_date
from wakeline.sources.storage import StoragePath, escape_glob

ARCHIVE_SUFFIX = ".csv.zst"
PLAIN_SUFFIX = ".csv"
DAY_FILE_PATTERN = r"ais-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv(?:\.zst)?"

# Used when a run configuration specifies neither a year nor a date.
DEFAULT_YEAR = 2024


def parse_file_date(file_name: str) -> str:
    """Parse the date from a daily file name, compressed or uncompressed; null if the name or date is invalid."""
    return parse_strict_date(
        rf"regexp_extract({file_name}, r'\A{DAY_FILE_PATTERN}\z', 1)"
    )


def archive_name(day: str) -> str:
    """Return a SQL expression for the name of a day's compressed file."""
    return f"concat('ais-', CAST({day} AS STRING), '{ARCHIVE_SUFFIX}')"


def archive_path(day: str) -> str:
    """Return a SQL expression for the path of a day's compressed file, relative to its source's directory."""
    return f"concat('raw/', year({day}), '/', {archive_name(day)})"


def resolve_run_date(run_year: str = "run_year", run_date: str = "run_date") -> str:
    """Return a SQL expression for a run configuration's date, defaulting to 1 January of its year.

    Evaluates to null if the date is invalid or conflicts with the year, which would put the file in the wrong
    directory.
    """
    day = parse_strict_date(
        f"coalesce({run_date}, concat(coalesce({run_year}, {DEFAULT_YEAR}), '-01-01'))"
    )
    return f"CASE WHEN {run_year} IS NULL OR {run_year} = year({day}) THEN {day} END"


def download_status(
    file_name: str = "file_name", size_bytes: str = "size_bytes"
) -> str:
    """Classify a download as ``missing``, ``empty``, ``bad_format`` or ``ok`` using only its name and size."""
    return (
        f"CASE WHEN {size_bytes} IS NULL THEN 'missing' WHEN {size_bytes} = 0 THEN 'empty' "
        f"WHEN NOT endswith({file_name}, '{ARCHIVE_SUFFIX}') THEN 'bad_format' ELSE 'ok' END"
    )


def read_raw_zones(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``<root>/<source_id>/raw`` as source_id, day, file_name, file_bytes and size_bytes.

    Files are opened only if ``file_bytes`` is selected, so reading just the keys costs only a file listing.
    """
    if not StoragePath(spark, root).exists():
        schema = "source_id BIGINT, day DATE, file_name STRING, file_bytes BINARY, size_bytes BIGINT"
        return spark.createDataFrame([], schema).limit(0)
    files = spark.read.load(
        escape_glob(root),
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"ais-*{ARCHIVE_SUFFIX}",
    )
    file_name = "substring_index(path, '/', -1)"
    columns = named(
        source_id=r"try_cast(regexp_extract(path, r'/(-?\d+)/raw/\d+/[^/]+\z', 1) AS BIGINT)",
        day=parse_file_date(file_name),
        file_name=file_name,
        file_bytes="content",
        size_bytes="length",
    )
    return files.select(*columns).filter("source_id IS NOT NULL AND day IS NOT NULL")


def write_raw_zones(files: DataFrame, root: str) -> None:
    """Write each row's ``file_bytes`` unchanged to the raw zone path for its ``source_id`` and ``day``.

    Executors write to a temporary file and then rename it, so a retried task never publishes a partial file.
    """
    root_uri = re.sub(r"\As3[an]:", "s3:", StoragePath(files.sparkSession, root).uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = arrow_fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
                parent, _, name = f"{base_path}/{path}".rpartition("/")
                temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{parent}/{name}")
            yield batch.select(["path"])

    targets = files.select(
        *named(path=f"concat(source_id, '/', {archive_path('day')})"), "file_bytes"
    )
    targets.mapInArrow(write_partition, "path STRING").write.format("noop").mode(
        "append"
    ).save()
