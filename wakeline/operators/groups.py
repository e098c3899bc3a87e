"""Apply vectorized functions to many small groups at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group id for each row. The table must be sorted by ``keys``, which must be non-null."""
    key_changed = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table[key].to_numpy()
        key_changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(key_changed)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` on sorted Arrow tables of complete groups, along with each row's group id.

    Unlike ``applyInArrow``, this makes one call per batch instead of one per group. Each group must still fit in
    memory, so callers should choose keys that bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            group_ids = assign_group_ids(table, keys)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield from func(
                    table.slice(0, last_group_start), group_ids[:last_group_start]
                ).to_batches()
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from func(table, assign_group_ids(table, keys)).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
