"""Compute the set of shingles (word n-grams) of each text, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.batches import sizes_to_offsets, split_words

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive words."""
    num_windows = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(n):
        hashes ^= word_hashes[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes after ASCII lowercasing.

    A text with fewer than ``n`` words yields a single shingle, and a blank text yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = window_hashes(word_hashes, n)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < n:
            return window_hashes(word_hashes[start:end], max(end - start, 1))
        sorted_hashes = np.sort(ngram_hashes[start : end - n + 1])
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    bounds = words.offsets.tolist()
    return [get_distinct_shingles(start, end) for start, end in zip(bounds, bounds[1:])]


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty list of NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.array([len(arr) for arr in arrays])), np.concatenate(arrays)
    )
