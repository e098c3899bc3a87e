"""Helpers to read corpus tables and pass input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import named, with_columns
from wakeline.sources.storage import escape_glob
from wakeline.sources.tables import table_path

BROADCAST_LIMIT_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def pack_columns(rows: DataFrame, /, **input_exprs: str) -> DataFrame:
    """Pack all columns into the ``carried`` struct and add the operator's named input expressions."""
    return rows.select(F.struct("*").alias("carried"), *named(**input_exprs))


def unpack_columns(
    rows: DataFrame, /, *result_cols: str, **result_exprs: str
) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns` and add result columns, replacing any with the same name."""
    new_cols = {
        name: F.expr(expr).alias(name)
        for name, expr in ({name: name for name in result_cols} | result_exprs).items()
    }
    field_names = rows.schema["carried"].dataType.names
    original_cols = {
        name.lower(): F.col("carried").getField(name).alias(name)
        for name in field_names
    }
    return rows.select(*(original_cols | new_cols).values())


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if that column exists."""
    return (
        with_columns(docs, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else docs
    )


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit. Larger tables fall back to a shuffle join."""
    return F.broadcast(table) if size_bytes <= BROADCAST_LIMIT_BYTES else table
