"""Extract two disjoint feature views of a document: text content and page metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.batches import (
    EncodedWords,
    sizes_to_offsets,
    split_words,
    slice_text_batches,
)
from wakeline.llm.shingles import window_hashes

VIEWS = ("content", "metadata")

WORD_BUCKETS = 64
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8

# Character classes, as UTF-8 bytes. The fraction of a text's bytes in each class is a feature.
CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"|/\\<>",
    b"#*$%&@^~=+_",
    b"()[]{}\"'-",
    bytes(range(128, 256)),
)


def _shares(
    row_indices: np.ndarray, categories: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    """Return a normalized histogram of categories for each row."""
    counts = np.bincount(
        row_indices * num_bins + categories, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters)] = class_id
    text_bytes = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    row_indices = np.arange(len(texts)).repeat(pc.binary_length(texts).to_numpy())
    return _shares(
        row_indices, byte_to_class[text_bytes], len(texts), len(CHARACTER_CLASSES) + 1
    )[:, :-1]


def _repeated_ngram_ratio(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier one."""
    ngram_hashes = window_hashes(hashes, n)
    bounds = offsets.tolist()
    per_text = (
        np.sort(ngram_hashes[start : max(start, end - n + 1)])
        for start, end in zip(bounds, bounds[1:])
    )
    return np.array(
        [
            np.count_nonzero(ngrams[1:] == ngrams[:-1]) / max(len(ngrams), 1)
            for ngrams in per_text
        ]
    )


def content_features(texts: pa.Array, words: EncodedWords) -> np.ndarray:
    """Compute character class ratios, n-gram repetition ratios and a hashed bag of words."""
    hashes = words.hashes()
    row_indices = np.arange(len(texts)).repeat(np.diff(words.offsets))
    bag_of_words = _shares(
        row_indices, (hashes % WORD_BUCKETS).astype(np.int64), len(texts), WORD_BUCKETS
    )
    char_ratios = _character_class_ratios(texts)
    repetition_ratios = [
        _repeated_ngram_ratio(hashes, words.offsets, n) for n in (1, 2, 5)
    ]
    return np.column_stack(
        [char_ratios, np.sqrt(char_ratios), *repetition_ratios, np.sqrt(bag_of_words)]
    )


def metadata_features(batch: pa.RecordBatch, words: EncodedWords) -> np.ndarray:
    """Compute size and layout features, and one-hot encode the hashed source and language."""
    length = pc.binary_length(batch["text"]).to_numpy()
    lines = pc.split_pattern(batch["text"], "\n")
    line_count = pc.list_value_length(lines).to_numpy()
    word_count = np.diff(words.offsets)
    longest_line = np.maximum.reduceat(
        pc.binary_length(lines.flatten()).to_numpy(), sizes_to_offsets(line_count)[:-1]
    )
    bytes_per_word = length / np.maximum(word_count, 1)
    layout = np.log1p(
        np.column_stack(
            [length, line_count, length / line_count, longest_line, bytes_per_word]
        )
    )
    source = np.eye(SOURCE_BUCKETS)[batch["source"].to_numpy()]
    language = np.eye(LANGUAGE_BUCKETS)[batch["lang"].to_numpy()]
    return np.column_stack([layout, layout**2, source, language])


def _to_list_array(features: np.ndarray) -> pa.Array:
    offsets = np.arange(len(features) + 1) * features.shape[1]
    return pa.ListArray.from_arrays(offsets, features.astype(np.float32).ravel())


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        views = content_features(batch["text"], words), metadata_features(batch, words)
        yield pa.record_batch(
            [batch["doc_id"], *map(_to_list_array, views)], ["doc_id", *VIEWS]
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and one feature array per view for each row.

    Null text is treated as empty. A null source or language is bucketed like any other value.
    """
    input_df = docs.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        f"pmod(xxhash64(source), {SOURCE_BUCKETS}) AS source",
        f"pmod(xxhash64(lang), {LANGUAGE_BUCKETS}) AS lang",
    )
    view_schema = ", ".join(f"{view} ARRAY<FLOAT>" for view in VIEWS)
    return input_df.mapInArrow(
        _featurize_batches, f"doc_id {dict(input_df.dtypes)['doc_id']}, {view_schema}"
    )
