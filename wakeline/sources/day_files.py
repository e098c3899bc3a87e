"""Read downloaded daily files that may be truncated, be in the wrong format or have different schemas.

Spark's CSV reader applies one header to all files, and a truncated archive either fails the job or yields partial
data. This module accepts only fully readable files and resolves columns by each file's own header. Python workers
only decompress; lines and fields are split by Spark expressions.

Each file is a row with ``file_name`` and ``file_bytes``; any other columns are passed through.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wakeline.functions import named, with_columns
from wakeline.functions.text import csv_fields
from wakeline.operators.joins import LookupTable
from wakeline.schemas import CSV_FIELDS
from wakeline.sources.raw_zone import (
    ARCHIVE_SUFFIX,
    PLAIN_SUFFIX,
    parse_file_date,
    resolve_run_date,
)
from wakeline.sources.storage import StoragePath, escape_glob

logger = logging.getLogger(__name__)

# Decompress in blocks of this size so that task memory doesn't grow with a file's uncompressed size.
BLOCK_BYTES = 1 << 20

# Files are fully validated before any line is emitted. Buffer up to this much text; decompress larger files twice.
HELD_BYTES = 128 << 20

IS_ARCHIVE = f"endswith(file_name, '{ARCHIVE_SUFFIX}')"
BLOCK_LINES = r"array_remove(split(lines, '\n'), '')"

_CONTENT = ("file_name", "file_bytes")


def _iter_text_blocks(file_name: str, content: pa.Buffer) -> Iterator[str]:
    """Yield a file's text in blocks of complete lines, normalizing CRLF to LF."""
    stream = pa.input_stream(
        content, compression="zstd" if file_name.endswith(ARCHIVE_SUFFIX) else None
    )
    partial_line = b""
    while chunk := stream.read(BLOCK_BYTES):
        lines, newline, partial_line = (partial_line + chunk).rpartition(b"\n")
        if newline:
            yield (lines + newline).replace(b"\r\n", b"\n").decode()
    if partial_line:
        yield partial_line.decode()


def _try_read_blocks(
    file_name: str, content: pa.Buffer, buffer_limit: int
) -> tuple[str | None, Iterable[str]]:
    """Validate an entire file and return ``(None, blocks)`` if it is readable, or ``(error, ())`` otherwise."""
    if not file_name.endswith((ARCHIVE_SUFFIX, PLAIN_SUFFIX)):
        return "not a CSV file name", ()
    buffered, size = [], 0
    try:
        for block in _iter_text_blocks(file_name, content):
            if size <= buffer_limit:
                buffered.append(block)
            size += len(block)
    except UnicodeDecodeError:
        return "not UTF-8", ()
    except OSError:
        return "not complete Zstandard data", ()
    if not buffered or buffered[0].startswith("\n"):
        return "no header", ()
    return None, (
        buffered if size <= buffer_limit else _iter_text_blocks(file_name, content)
    )


def _iter_blocks_with_header(
    blocks: Iterable[str], max_records: int | None
) -> Iterator[tuple[str, str]]:
    """Yield ``(header, block)`` for each block of data lines in a readable file."""
    header = None
    for block in blocks:
        if header is None:
            header, _, block = block.partition("\n")
        if max_records is not None:
            lines = [line for line in block.split("\n") if line][:max_records]
            block, max_records = "\n".join(lines), max_records - len(lines)
        yield header, block
        if max_records == 0:
            return


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per file, using its index in ``paths`` as ``file_id``. Missing files are skipped."""
    existing = {
        file_id: file
        for file_id, path in enumerate(paths)
        if (file := StoragePath(spark, path)).exists()
    }
    listing = [
        (file_id, file.name, file.qualified, not file.read_bytes(1))
        for file_id, file in existing.items()
    ]
    metadata = spark.createDataFrame(
        listing, "file_id BIGINT, file_name STRING, path STRING, is_empty BOOLEAN"
    )
    contents = spark.read.format("binaryFile").load(
        list({escape_glob(file.path) for file in existing.values()})
    )
    non_empty = contents.join(F.broadcast(metadata), "path").selectExpr(
        "file_id", "file_name", "content AS file_bytes"
    )
    # Spark's file scan skips empty files, so add them back to distinguish them from missing ones.
    return non_empty.union(
        metadata.filter("is_empty").selectExpr("file_id", "file_name", "X''")
    )


def with_read_error(files: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the read error, or null if the file is readable."""

    def get_read_errors(names: pa.Array, contents: pa.Array) -> pa.Array:
        results = (
            _try_read_blocks(name, content.as_buffer(), 0)
            for name, content in zip(names.to_pylist(), contents)
        )
        return pa.array([error for error, _ in results], pa.string())

    # Mark the UDF nondeterministic so that a filter on it can't be pushed below a join and read unrequested files.
    read_error_udf = F.arrow_udf(get_read_errors, "string").asNondeterministic()
    return files.withColumn("fault", read_error_udf(*_CONTENT))


def read_text_blocks(files: DataFrame, max_records: int | None = None) -> DataFrame:
    """Split each readable file into one or more blocks of ``lines``, with its column names in ``header``.

    An unreadable file produces a single row with ``fault`` set and is reported in the executor logs.
    """
    passthrough_fields = [field for field in files.schema if field.name not in _CONTENT]
    passthrough_cols = [field.name for field in passthrough_fields]
    added_cols = ["fault", "header", "lines"]
    buffer_limit = HELD_BYTES

    def build_batch(
        source: pa.RecordBatch, blocks: list[tuple[int, str | None, str, str]]
    ) -> pa.RecordBatch:
        row_indices, *added_values = zip(*blocks)
        columns = [
            source[name].take(pa.array(row_indices)) for name in passthrough_cols
        ]
        return pa.record_batch(
            [*columns, *(pa.array(values, pa.string()) for values in added_values)],
            [*passthrough_cols, *added_cols],
        )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, size = [], 0
            for row_index, (name, content) in enumerate(
                zip(batch["file_name"].to_pylist(), batch["file_bytes"])
            ):
                error, text_blocks = _try_read_blocks(
                    name, content.as_buffer(), buffer_limit
                )
                if error:
                    keys = {
                        key: batch[key][row_index].as_py() for key in passthrough_cols
                    }
                    logger.warning(
                        "Skipped unreadable file %s %s: %s", name, keys, error
                    )
                    blocks.append((row_index, error, "", ""))
                for header, lines in _iter_blocks_with_header(text_blocks, max_records):
                    blocks.append((row_index, None, header, lines))
                    size += len(header) + len(lines)
                    if size >= BLOCK_BYTES:
                        yield build_batch(batch, blocks)
                        blocks, size = [], 0
            if blocks:
                yield build_batch(batch, blocks)

    schema = StructType(
        [*passthrough_fields, *(StructField(name, StringType()) for name in added_cols)]
    )
    return with_columns(
        files.mapInArrow(decompress, schema), header=csv_fields("header")
    )


def parse_records(blocks: DataFrame, fields: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Parse the output of :func:`read_text_blocks` into one row of string ``fields`` per record.

    A field is null if it is empty, or missing from the header or from a short line.
    """
    passthrough_cols = blocks.drop("fault", "header", "lines").columns
    field_indices = ", ".join(
        f"CAST(array_position(header, '{field}') AS INT) - 1" for field in fields
    )
    return (
        blocks.select(
            *passthrough_cols, "lines", *named(places=f"array({field_indices})")
        )
        .select(*passthrough_cols, "places", *named(line=f"explode({BLOCK_LINES})"))
        .select(*passthrough_cols, "places", *named(record=csv_fields("line")))
        .select(
            *passthrough_cols,
            *named(
                **{
                    field: f"nullif(get(record, places[{i}]), '')"
                    for i, field in enumerate(fields)
                }
            ),
        )
    )


def read_records(
    files: DataFrame,
    fields: Sequence[str] = CSV_FIELDS,
    max_records: int | None = None,
    share: bool = False,
) -> DataFrame:
    """Read the records of each readable file, optionally limited to the first ``max_records`` per file.

    By default, a file is parsed by the task that decompresses it. For a few large files, set ``share`` to rebalance
    the blocks across tasks before parsing.
    """
    blocks = read_text_blocks(files, max_records)
    return parse_records(blocks.hint("rebalance") if share else blocks, fields)


def select_requested_files(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Select one readable file for each requested source and date, adding its ``day`` column.

    Prefer compressed files, then the latest download. Files for other dates aren't opened, and the selection
    aggregates only IDs, so it doesn't shuffle file contents.
    """
    join_keys = ["source_id", "day"]
    requested = LookupTable.measured(
        requests.select("source_id", *named(day=resolve_run_date())).distinct(),
        join_keys,
    )
    dated_files = with_columns(files, day=parse_file_date("file_name"))
    readable_files = with_read_error(requested.join(dated_files, "inner")).filter(
        "fault IS NULL"
    )
    selected_ids = readable_files.groupBy(*join_keys).agg(
        *named(file_id=f"max(struct({IS_ARCHIVE}, file_id)).file_id")
    )
    return LookupTable.measured(selected_ids, [*join_keys, "file_id"]).join(
        dated_files, "inner"
    )
