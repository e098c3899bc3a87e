"""Test the co-trained quality classifier against held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_records
from wakeline.llm import queries
from wakeline.llm.quality_classifier import CoTrainingConfig, classify_quality


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, quality INT")


def corrupt_text(text):
    return text.upper().replace(" ", "!")


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    scored = collect_records(queries.quality_scores(spark, large_dir))
    held_out = [
        (row["score"], row["held_out_label"])
        for row in scored
        if row["held_out_label"] is not None
    ]
    scores, labels = np.array(held_out).T
    assert len(scored) == 10_000 and len(held_out) > 500
    assert (scores[labels == 1] >= 0.5).mean() > 0.98 and (
        scores[labels == 0] < 0.5
    ).mean() > 0.9
    assert (
        abs(scores.mean() - labels.mean()) < 0.02
        and ((scores - labels) ** 2).mean() < 0.02
    )


def test_co_training_improves_metadata_accuracy_on_unlabelled_sources(spark):
    rng = random.Random(1)
    sources = ["spam", "news"] * 100 + ["junk", "books"] * 300
    rows = [
        (
            doc_id,
            generate_prose(rng) if doc_id % 2 else generate_prose(rng).upper(),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    labels_df = create_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(200)))

    def compute_metadata_accuracy(rounds):
        scored = collect_by_id(
            classify_quality(
                docs_df, labels_df, CoTrainingConfig(rounds=rounds, per_round=100)
            )
        )
        return np.mean(
            [
                (scored[doc_id]["metadata_score"] > 0.5) == doc_id % 2
                for doc_id in range(200, 800)
            ]
        )

    assert compute_metadata_accuracy(0) < 0.7 and compute_metadata_accuracy(2) > 0.95


def test_held_out_labels_do_not_affect_scores(spark):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_prose(rng)
                    if doc_id % 2
                    else corrupt_text(generate_prose(rng))
                ),
            )
            for doc_id in range(120)
        ],
    )
    config = CoTrainingConfig(max_labelled=50, rounds=1)
    scored = collect_by_id(
        classify_quality(
            docs_df,
            create_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(100))),
            config,
        )
    )
    flipped_labels = (
        (
            doc_id,
            doc_id % 2 if scored[doc_id]["held_out_label"] is None else 1 - doc_id % 2,
        )
        for doc_id in range(100)
    )
    rescored = collect_by_id(
        classify_quality(docs_df, create_labels_df(spark, flipped_labels), config)
    )
    assert all(
        rescored[doc_id]["score"] == pytest.approx(row["score"])
        for doc_id, row in scored.items()
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 1)],
        [(0, 0), (0, 1), (1, None), (None, 1), (99, 0), (6, 1), (7, 0), (8, 0)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    rng = random.Random(3)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(rng, 20_000),
                corrupt_text(generate_prose(rng)),
                "$$$",
            ]
        ),
        (None, "x", None),
        (8, "$$$"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "label", "content", "score"
    )
    scored = collect_records(
        classify_quality(
            docs_df, create_labels_df(spark, labels), CoTrainingConfig(rounds=1)
        )
    )
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert len({row["score"] for row in scored if row["doc_id"] == 8}) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            documents(spark, []), create_labels_df(spark, [(1, 1)])
        ).count()
        == 0
    )
