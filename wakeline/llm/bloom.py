"""A blocked Bloom filter over 64-bit hashes, built on the cluster and probed in every task.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import named
from wakeline.llm.batches import sizes_to_offsets

BITS_PER_KEY = 16
MAX_BYTES = 64 << 20

# A block is one cache line of eight 64-bit words. Each key sets one bit per word, selected by six bits of its hash.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 64


def build_filter(
    hashes: DataFrame, num_keys: int, max_bytes: int = MAX_BYTES
) -> np.ndarray:
    """Build a Bloom filter over the ``hash`` column, sized for ``num_keys`` values, and return its blocks.

    The size is capped at ``max_bytes``. More keys raise the false positive rate but never cause false negatives.
    """
    # An odd block count makes a key's block index independent of its bit positions.
    num_blocks = (
        max(1, min(num_keys * BITS_PER_KEY // 8, max_bytes) // _BLOCK_BYTES) - 1
    ) | 1
    word_exprs = {
        f"word{w}": f"bit_or(shiftleft(1L, int(shiftright(hash, {6 * w}) & 63)))"
        for w in range(_WORDS_PER_BLOCK)
    }
    populated_blocks = (
        hashes.groupBy(*named(block=f"pmod(hash, {num_blocks})"))
        .agg(*named(**word_exprs))
        .toArrow()
    )
    bloom_filter = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
    bloom_filter[populated_blocks["block"].to_numpy()] = np.column_stack(
        [populated_blocks[name].to_numpy() for name in word_exprs]
    )
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False means definitely absent; true means possibly present."""
    bit_positions = (hashes[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK)) & 63
    return ((bloom_filter[hashes % len(bloom_filter)] >> bit_positions) & 1).all(axis=1)


def build_membership_udf(
    hashes: DataFrame, num_keys: int, max_bytes: int = MAX_BYTES
) -> Callable[[Column], Column]:
    """Build and broadcast a Bloom filter, and return a UDF that applies :func:`might_contain` to arrays of hashes."""
    broadcast_filter = hashes.sparkSession.sparkContext.broadcast(
        build_filter(hashes, num_keys, max_bytes)
    )

    def probe(hash_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(
            pc.list_value_length(hash_lists).fill_null(0).to_numpy()
        )
        return pa.ListArray.from_arrays(
            offsets,
            might_contain(broadcast_filter.value, hash_lists.flatten().to_numpy()),
        )

    return F.arrow_udf(probe, "ARRAY<BOOLEAN>")
