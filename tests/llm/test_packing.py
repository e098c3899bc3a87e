"""Test sequence packing against per-piece best-fit decreasing, and token IDs against direct tokenizer output."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_records
from wakeline.llm import queries, tokens
from wakeline.llm.frames import read_corpus_table
from wakeline.llm.packing import assemble_sequences, pack_documents, plan_slots
from wakeline.llm.settings import training_vocabulary
from wakeline.llm.tokens import Vocabulary


def expected_pieces(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, start, len(
                ids[start : start + capacity]
            ), ids[start : start + capacity]


def check_contiguous_and_get_lengths(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return sorted(sequence_lengths.values())


def best_fit_sequence_lengths(piece_lengths, capacity):
    sequence_lengths = []
    for length in sorted(piece_lengths, reverse=True):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_best_fit_decreasing(histogram):
    sequence_lengths = Counter()
    for slots in plan_slots(histogram, 30):
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert sequence_lengths[sequence_id] == slots.first_offset
            sequence_lengths[sequence_id] += slots.each * slots.length
    assert sorted(sequence_lengths.values()) == best_fit_sequence_lengths(
        Counter(histogram).elements(), 30
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_every_token_exactly_once(spark, monkeypatch, file, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    rng = random.Random(2)
    vocabulary = Vocabulary.load(file, 0, by_word)
    fragments = [
        "Σ",
        "e",
        "\u0301",
        "'s",
        "1",
        "İ",
        " ",
        "\n",
        "\u00a0",
        "\u2028",
        "\x1c",
        "😀",
        "<|endoftext|>",
    ]
    fragments += [".", ",", "!", "'", "É", "ß", "ж", "ʹ", "ǅ"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 2000),
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(200)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "another text"),
        *[(500, "a repeated row")] * 100,
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length", "piece", "ids"),
        vocabulary,
        64,
    )
    records = collect_records(packed_df)
    assert_rows(
        [
            (
                p["doc_id"],
                p["piece"],
                p["start"],
                p["length"],
                np.frombuffer(p["ids"], "<u2").tolist(),
            )
            for p in records
        ],
        expected_pieces(rows, vocabulary, 64),
    )
    assert check_contiguous_and_get_lengths(records) == best_fit_sequence_lengths(
        [piece["length"] for piece in records], 64
    )
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    assert all(
        sequences[p["sequence_id"]]["ids"][2 * p["offset"] :].startswith(p["ids"])
        for p in records
    )


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), training_vocabulary()).count() == 0


def test_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load("byte_bpe_50k.json", 0, by_word=True)


def test_packs_sample_corpus_with_high_utilization(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    records = collect_records(queries.packed_pieces(spark, sample_dir))
    pieces = expected_pieces(rows, training_vocabulary(), 2048)
    expected = [(*piece, zlib.crc32(np.array(ids, "<u4"))) for *piece, ids in pieces]
    assert_rows([tuple(piece.values())[:5] for piece in records], expected)
    sequence_lengths = check_contiguous_and_get_lengths(records)
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
