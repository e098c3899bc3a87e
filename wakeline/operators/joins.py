"""Join a large, skewed input to a lookup table that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialize_with_metric

BROADCAST_LIMIT_BYTES = 256 << 20
SALTS = 64

_SHORT_VALUE_BYTES = 32


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner or left join with each key salted into ``SALTS`` buckets, replicating ``table`` for each salt.

    The salt is a hash of the row, so partitioning stays deterministic across task retries.
    """
    salted = rows.selectExpr("*", f"CAST(pmod(xxhash64(*), {SALTS}) AS INT) AS _salt")
    replicated = table.selectExpr("*", f"explode(sequence(0, {SALTS - 1})) AS _salt")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A table of at most ``size_bytes`` in memory. Uses a broadcast join if it fits, and a salted join otherwise."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def counted(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Estimate the size of a materialized table of numbers and short strings from its row count."""
        return cls(table, keys, table.count() * _SHORT_VALUE_BYTES * len(table.columns))

    @classmethod
    def measured(
        cls, table: DataFrame, keys: Sequence[str], extra_bytes: str = "0"
    ) -> LookupTable:
        """Materialize a table and measure it. ``extra_bytes`` is SQL for the size of a row's strings and arrays."""
        row_bytes = f"{32 + 8 * len(table.columns)} + {extra_bytes}"
        materialized, size_bytes = materialize_with_metric(
            table, "lookup", f"sum({row_bytes})"
        )
        return cls(materialized, keys, size_bytes)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Enrich ``rows``, a batch or streaming DataFrame, using an inner or left join on the lookup keys."""
        if self.size_bytes <= BROADCAST_LIMIT_BYTES:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        return salted_join(rows, self.table, self.keys, how)
