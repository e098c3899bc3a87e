"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "😀 É\u00a0é \x00 \x0b \x1c\x85 z",
    "\n\nline\r\n\r\nline\r\n",
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "carried original key draw position rank words lines document removed remaining digest node first matches known "
    "has_digit blocks weight at col _group _slice _evaluated odd.name"
).split()


def split_into_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(rng: random.Random, num_words: int = 12) -> str:
    """Generate a sentence of random lower-case words ending in a full stop."""
    return (
        " ".join(
            "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7)))
            for _ in range(num_words)
        )
        + "."
    )


def generate_prose(rng: random.Random, num_lines: int = 8) -> str:
    """Generate random text with one sentence per line."""
    return "\n".join(sentence(rng) for _ in range(num_lines))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    data = [
        (doc_id, text, "en", [*source, "web"][0], len(text) if text else None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(data, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, each with its own name as the value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(records: list[dict]) -> None:
    """Assert that the default columns added by :func:`with_conflicting_columns` are unchanged."""
    assert records and all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect a DataFrame into a dict of records keyed by ``id_column``."""
    return {record[id_column]: record for record in df.toArrow().to_pylist()}
