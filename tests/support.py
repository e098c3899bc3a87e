"""Helpers for comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import TABLE_SCHEMAS
from wakeline.sources.tables import table_path


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps normalized to naive UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(
        (tuple(record.values()) for record in collect_records(df)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        repr(round(value, 6) + 0.0) if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that two results have the same rows, including duplicates, in any order. Floats use a tolerance."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(result)
            if isinstance(result, DataFrame)
            else sorted(map(tuple, result), key=_row_sort_key)
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame matches the columns and rows of a DuckDB query, and return the row count."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert_rows(df, expected_rows)
    return len(expected_rows)


def sql_records(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts."""
    relation = run_sql(data_dir, sql)
    return [
        dict(zip(relation.columns, map(_normalize_value, row)))
        for row in relation.fetchall()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
