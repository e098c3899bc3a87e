"""Test the pruned vector search against a brute-force inner product search."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows
from wakeline.llm import vector_search


def run_top_k(spark, rows, k):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    vectors_df = vector_search.quantize(
        with_conflicting_columns(embeddings_df, "vector", "score", "scaled"), 1024
    )
    return vector_search.top_k(vectors_df.filter("vec_id % 5 = 0"), vectors_df, k)


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], v)), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize("block_components", [vector_search.BLOCK_COMPONENTS, 2000])
def test_results_are_exact_with_ties_and_mixed_dimensions_and_scales(
    spark, monkeypatch, block_components
):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", block_components)
    rng = random.Random(1)
    vectors = [
        [rng.gauss(0, scale) for _ in range(rng.choice([37, 37, 5]))]
        for scale in [1, 0.001, 20_000] * 200
    ]
    vectors += [vectors[2]] * 200 + [[], [0.0] * 37]
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -50))
    assert_rows(run_top_k(spark, rows, 10), brute_force_top_k(rows, 10))


def test_upper_bounds_tighten_as_segment_width_decreases():
    left, right = np.random.default_rng(2).integers(-999, 999, (2, 50, 70))
    upper_bounds = [
        vector_search.segment_statistics(left, width)
        @ vector_search.segment_statistics(right, width).T
        for width in (64, 16, 4, 2)
    ]
    assert (np.diff([*upper_bounds, left @ right.T], axis=0) < 1e-6).all()


def test_ignores_invalid_and_duplicate_vectors(spark):
    valid_rows = [(0, [1.0]), (1, [-0.0001]), (2, [2.0])]
    invalid_rows = [
        (5, None),
        (10, [None]),
        (15, [math.nan]),
        (20, [-math.inf]),
        (25, [1e30]),
        (None, [1.0]),
        (2, [0.5]),
    ]
    assert_rows(
        run_top_k(spark, valid_rows * 2 + invalid_rows, 10),
        brute_force_top_k(valid_rows, 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_top_k(spark, rows, 3).count() == 0
