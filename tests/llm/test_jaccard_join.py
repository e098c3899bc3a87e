"""Test the prefix-tree Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sentence,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_rows, collect_records
from wakeline.llm import frames, jaccard_join
from wakeline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from wakeline.llm.prefix_tree import OrderedSets, find_similar_sets
from wakeline.operators import components

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=20)


def build_shingles(text, width):
    words = [word.encode().lower() for word in split_into_words(text)]
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def expected_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]


def expected_clusters(texts, similarity):
    shingle_sets = [build_shingles(text, similarity.width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in expected_similar_pairs(shingle_sets, similarity.percent):
        new_label, old_label = sorted((labels[a], labels[b]))
        labels = (
            [new_label if label == old_label else label for label in labels]
            if new_label != old_label
            else labels
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "x", sentence(rng, 1), sentence(rng, 2)]
        )
    return " ".join(words)


def generate_overlapping_texts():
    rng = random.Random(1)
    base_text = sentence(rng, 100)
    footer = sentence(rng, 40)
    words = sentence(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(150)),
    ]
    texts += [f"{sentence(rng, rng.randint(1, 30))} {footer}" for _ in range(80)]
    texts += [
        " ".join(words[start : start + rng.randint(40, 60)])
        for start in range(0, 300, 3)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(100)]
    rng.shuffle(texts)
    return texts


@settings(database=None, deadline=None)
@given(SETS, SETS, st.integers(1, 100))
def test_prefix_tree_matches_brute_force(indexed, probes, percent):
    sides = (
        OrderedSets([np.array(sorted(s)) for s in side], np.array(list(map(len, side))))
        for side in (indexed, probes)
    )
    actual = {
        (a, b) for a, matches in find_similar_sets(*sides, percent) for b in matches
    }
    pairs = ((a, x, b, y) for a, x in enumerate(indexed) for b, y in enumerate(probes))
    assert actual == {
        (a, b) for a, x, b, y in pairs if 100 * len(x & y) >= percent * len(x | y)
    }


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(SimilarityConfig(), 8), (SimilarityConfig(2, 50), 128)],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, block_sets):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    texts = generate_overlapping_texts()
    assert_rows(
        near_duplicate_classes(documents(spark, enumerate(texts)), similarity),
        expected_clusters(texts, similarity),
    )


def test_clusters_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    texts = generate_overlapping_texts()
    assert_rows(
        near_duplicate_classes(documents(spark, enumerate(texts))),
        expected_clusters(texts, SimilarityConfig()),
    )


def test_edges_are_not_shuffled_into_a_single_group(spark, monkeypatch):
    monkeypatch.setattr(
        components, "map_groups", lambda *_: pytest.fail("All links went to one group")
    )
    words = sentence(random.Random(3), 200).split()
    texts = [" ".join(words[start : start + 60]) for start in range(0, 140, 4)]
    assert_rows(
        near_duplicate_classes(documents(spark, enumerate(texts))),
        expected_clusters(texts, SimilarityConfig()),
    )


def test_finds_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    texts = generate_overlapping_texts()
    canonical_ids = [
        texts.index(text) if split_into_words(text) else doc_id
        for doc_id, text in enumerate(texts)
    ]
    pairs_df, members_df = find_similar_pairs(documents(spark, enumerate(texts)))
    expected_pairs = expected_similar_pairs(
        [build_shingles(text, 5) for text in texts], 80
    )
    assert_rows(
        pairs_df,
        [
            (a, b)
            for a, b in expected_pairs
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )
    assert_rows(members_df, enumerate(canonical_ids))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words_a = sentence(rng, 104).split()
    words_b = sentence(rng, 104).split()
    long_text = sentence(rng, 150_000)
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    texts += [
        long_text,
        f"{long_text} {sentence(rng, 100)}",
        f"{long_text} {sentence(rng, 60_000)}",
    ]
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert_rows(clusters_df.drop("n_shingles"), enumerate([0, 0, 2, 3, 4, 4, 6]))


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (7, "a b"),
        (7, "c"),
        (8, "d"),
        (8, "d"),
        (None, "e"),
        (9, None),
        (10, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_shingles")
    deduped = collect_records(drop_near_duplicates(docs))
    assert_rows(
        [(row["doc_id"], row["text"]) for row in deduped],
        [rows[1], *rows[3:5], *rows[6:]],
    )
    assert_conflicting_columns_preserved(deduped)


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
