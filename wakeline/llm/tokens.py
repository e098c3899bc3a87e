"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import Model

from wakeline.llm.batches import sizes_to_offsets, split_words, slice_text_batches

REMEMBERED_WORDS = 800_000

_PROBE = " One  two,\tthree?!\n4 é. ΟΔΟΣ it's Straße;\r\n"

# Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_CLOSING_MARKS = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer, its end-of-document token id, and the dtype used to store token ids.

    Set ``by_word`` only if the tokenizer drops whitespace and always splits on it and between letters and trailing
    punctuation. Each distinct word is then encoded only once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    id_type: str
    by_word: bool

    @classmethod
    def load(
        cls,
        file_name: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
    ) -> Vocabulary:
        """Load a tokenizer from ``folder`` (default: ``$TOKENIZER_DIR``). Executors don't need the file."""
        tokenizer = Tokenizer.from_file(
            str(Path(folder or os.environ["TOKENIZER_DIR"], file_name))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        fits_uint16 = max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        vocabulary = cls(
            tokenizer.to_str(), end_id, "<u2" if fits_uint16 else "<u4", by_word
        )
        encoder = _Encoder(vocabulary)
        sample = pa.array([_PROBE])
        if by_word and encoder.by_word(sample) != encoder.whole(sample):
            raise ValueError(
                f"{file_name} joins words to white space or punctuation, so it can't be applied by word"
            )
        return vocabulary


class _Encoder:
    """Encodes texts as token id bytes. The word cache starts empty and is populated lazily on each worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._definition = vocabulary.definition
        self._id_type = np.dtype(vocabulary.id_type)
        self._known: dict[str, bytes] = {}
        self._capacity = REMEMBERED_WORDS

    def whole(self, texts: pa.Array) -> list[bytes]:
        """Encode each full text, bypassing the word cache."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, self._id_type).tobytes() for encoding in encodings
        ]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode each distinct word once, then concatenate the token ids for each text."""
        words = split_words(texts)
        cache_get = self._known.get
        distinct_ids = [
            cache_get(word) or self._learn(word)
            for word in words.distinct.to_numpy(zero_copy_only=False)
        ]
        ids_per_word = pa.array(distinct_ids, pa.large_binary()).take(words.codes)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(self._known) > self._capacity:
            self._known.popitem()
        ids = bytes(ids_per_word.buffers()[2] or b"")
        bounds = sizes_to_offsets(pc.binary_length(ids_per_word).to_numpy())[
            words.offsets
        ].tolist()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each letter to its mid-word form after normalization and pre-tokenization.

        Letters that cause the pre-tokenizer to split a word are omitted.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translations = {}
        for letter in _LETTERS if pre_tokenizer else ():
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            (pre_token, _), *rest = pre_tokenizer.pre_tokenize_str(word)
            if not rest and pre_token[0] == pre_token[-1] == "a":
                translations[ord(letter)] = pre_token[1:-1]
        return translations

    @cached_property
    def _spelled_letters(self) -> frozenset[str]:
        return frozenset(map(chr, self._spellings))

    def _learn(self, word: str) -> bytes:
        """Encode a word and cache the result.

        Words covered by the translation table skip the normalizer and pre-tokenizer, which dominate encoding time.
        """
        stem = word.rstrip(_CLOSING_MARKS)
        if not stem or not self._spelled_letters.issuperset(stem):
            ids = np.array(
                self._tokenizer.encode(word, add_special_tokens=False).ids,
                self._id_type,
            ).tobytes()
        elif suffix := word[len(stem) :]:
            ids = (self._known.get(stem) or self._learn(stem)) + (
                self._known.get(suffix) or self._learn(suffix)
            )
        else:
            tokens = self._model.tokenize(word.translate(self._spellings))
            ids = np.array([token.id for token in tokens], self._id_type).tobytes()
        self._known[word] = ids
        return ids


def tokenize(docs: DataFrame, vocabulary: Vocabulary, chunk_length: int) -> DataFrame:
    """Tokenize each document, append the end-of-document id, and split into chunks of ``chunk_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset), ``length`` and ``ids`` (the bytes of
    a ``vocabulary.id_type`` array). Only a document's last chunk may be shorter. Null and empty texts yield only the
    end-of-document id. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
    encoder_bc = docs.sparkSession.sparkContext.broadcast(_Encoder(vocabulary))
    by_word = vocabulary.by_word
    end_token = np.array([vocabulary.end_id], vocabulary.id_type).tobytes()
    chunk_bytes = chunk_length * len(end_token)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_bc.value.by_word if by_word else encoder_bc.value.whole
        for batch in slice_text_batches(batches):
            encoded = encode(batch["text"])
            chunks = (
                (row, offset // chunk_bytes, ids[offset : offset + chunk_bytes])
                for row, ids in enumerate(text_ids + end_token for text_ids in encoded)
                for offset in range(0, len(ids), chunk_bytes)
            )
            rows, chunk_nums, ids = zip(*chunks)
            columns = [
                batch["doc_id"].take(list(rows)),
                pa.array(chunk_nums, pa.int32()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    texts = docs.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")
    chunks = texts.mapInArrow(
        tokenize_batches,
        f"doc_id {dict(texts.dtypes)['doc_id']}, piece INT, ids BINARY",
    )
    length_expr = f"octet_length(ids) DIV {len(end_token)} AS length"
    return chunks.selectExpr(
        "doc_id", "piece", f"piece * {chunk_length}L AS start", length_expr, "ids"
    )
