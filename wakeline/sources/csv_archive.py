"""Read a raw zone's daily CSV files, which have headers, with Spark's built-in batch and streaming readers."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named, with_columns
from wakeline.sources.raw_zone import ARCHIVE_SUFFIX, PLAIN_SUFFIX, parse_file_date
from wakeline.sources.storage import StoragePath, escape_glob
from wakeline.sources.tables import build_file_stream_reader

# RFC 4180 quoting: the quote is the only escape character. Leaving charToEscapeQuoteEscaping unset drops NULs.
# With enforceSchema off, a file whose header differs from the schema fails the read instead of mapping by position.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
}

_CHUNK_BYTES = 1 << 12
_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _read_header_line(file: StoragePath) -> bytes:
    """Return the first non-blank line, regardless of its length or position, or empty bytes if there is none."""
    with file.open() as raw_stream:
        stream = (
            pa.input_stream(raw_stream, compression="zstd")
            if file.path.endswith(".zst")
            else raw_stream
        )
        partial_line = b""
        try:
            while chunk := stream.read(_CHUNK_BYTES):
                *lines, partial_line = (
                    (partial_line + chunk).replace(b"\r", b"\n").split(b"\n")
                )
                if header := next(filter(bytes.strip, lines), None):
                    return header
        except OSError as error:
            raise ValueError(f"{file.path} is not Zstandard data") from error
    return partial_line if partial_line.strip() else b""


def _group_files_by_header(
    directories: Iterable[StoragePath],
) -> dict[tuple[bytes, bool], list[str]]:
    """Group daily files by header line and compression, keeping one copy of each. A year has a few hundred at most."""
    groups = defaultdict(list)
    for directory in directories:
        entries = {
            entry.name: entry
            for entry in directory.entries()
            if not entry.name.startswith(("_", "."))
        }
        for name, entry in entries.items():
            only_compressed = (
                name.endswith(ARCHIVE_SUFFIX)
                and name.removesuffix(".zst") not in entries
            )
            if not (name.endswith(PLAIN_SUFFIX) or only_compressed):
                continue
            day_path = directory / name
            parts = [day_path]
            if entry.is_folder:
                parts = (
                    day_path / part.name
                    for part in day_path.entries()
                    if not part.name.startswith(("_", "."))
                )
            if header := next(filter(None, map(_read_header_line, parts)), None):
                groups[header, only_compressed].append(escape_glob(day_path.path))
    return groups


def _parse_simple_header(header: bytes) -> list[str]:
    """Return the column names, or an empty list if any is quoted, blank, duplicated or otherwise needs a CSV parser."""
    names = header.decode().split(",") if re.fullmatch(rb"\w+(,\w+)*", header) else []
    return names if len(set(map(str.lower, names))) == len(names) else []


def _read_as_strings(
    spark: SparkSession, paths: list[str], header: bytes, multiline: bool
) -> DataFrame:
    """Read files that share the same ``header`` line into a DataFrame of string columns."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline)
    # An explicit schema avoids a second file listing and an extra Spark job to read the header.
    # The multiline parser treats even a line of spaces as the header, so let it infer the column names itself.
    if not multiline and (names := _parse_simple_header(header)):
        reader = reader.schema(", ".join(f"`{name}` STRING" for name in names))
    return reader.csv(paths)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Prepend ``line_id`` and ``file_date`` from file metadata and row position, or cast them if both already exist."""
    if {"line_id", "file_date"} <= set(lines.columns):
        return with_columns(
            lines, line_id="bigint(line_id)", file_date="date(file_date)"
        )
    day = parse_file_date("_metadata.file_name")
    # Bit layout, high to low: the date, the file split's start offset in MiB, the row index within the task.
    position = f"shiftleft(_metadata.file_block_start DIV {1 << 20}, 29) + monotonically_increasing_id() % {1 << 29}"
    return lines.select(
        *named(
            line_id=f"shiftleft(bigint(unix_date({day})), 46) + {position}",
            file_date=day,
        ),
        "*",
    )


def read_archive(
    spark: SparkSession,
    raw_root: str,
    years: Iterable[int] | None = None,
    multiline: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read the daily files in ``<raw_root>/<year>/`` as string columns, for all years unless ``years`` is given.

    Columns are resolved by each file's header, so files may reorder or omit them. If a day has both an uncompressed
    and a compressed file, only the uncompressed one is read, because it is splittable. A very large day may be a
    directory with the daily file's name, holding part files that each have a header. ``multiline`` allows line breaks
    in quoted fields, but limits parallelism to one task per file. ``numbered`` adds the ``line_id`` and ``file_date``
    columns needed for track analysis; part files have no defined row order, so they must already contain both.
    """
    root = StoragePath(spark, raw_root)
    if years is None:
        years = [
            entry.name
            for entry in root.entries()
            if entry.is_folder and entry.name.isdigit()
        ]
    groups = _group_files_by_header(
        root / year for year in sorted(set(map(str, years)))
    )
    if not groups:
        raise FileNotFoundError(
            f"No CSV day files for the chosen years under {raw_root}"
        )
    dfs = [
        _read_as_strings(spark, paths, header, multiline)
        for (header, _), paths in groups.items()
    ]
    dfs = map(with_line_numbers, dfs) if numbered else dfs
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stream_day_files(
    spark: SparkSession, raw_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file, compressed or uncompressed, without reading its contents.

    ``day_file`` is the same path, or the parent directory if the day is split into part files.
    """
    pattern = f"{escape_glob(raw_root)}/*/*{{{PLAIN_SUFFIX},{ARCHIVE_SUFFIX}}}"
    files = (
        build_file_stream_reader(spark, _LISTING_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(pattern)
    )
    return files.selectExpr(
        "path", r"regexp_replace(path, r'(\.csv(?:\.zst)?)/[^/]+\z', '$1') AS day_file"
    )
