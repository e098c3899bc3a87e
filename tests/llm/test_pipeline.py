"""Test the pipeline end to end, and each stage in isolation on edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    sentence,
    with_conflicting_columns,
)
from tests.support import collect_records


def test_pipeline_applies_each_stage(spark, tmp_path):
    rng = random.Random(1)
    passage = generate_prose(rng, 30)
    paragraph = sentence(rng, 200)
    clean_rows = [
        (doc_id, generate_prose(rng, 12), "ab"[doc_id % 2]) for doc_id in range(10, 90)
    ]
    dirty_rows = [
        (1, "Too short.", "a"),
        (2, f"Home | News | Contact\n{passage}", "a"),
        (3, passage, "a"),
        (4, f"{generate_prose(rng, 20)}\n{passage}", "a"),
        (5, paragraph, "a"),
        (6, f"{paragraph} And more.", "a"),
    ]
    docs_df = documents(spark, dirty_rows + clean_rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results[name] = collect_records(docs_df)
    *document_outputs, packed = results.values()
    assert all(
        row["n_chars"] == len(row["text"]) for rows in document_outputs for row in rows
    )
    quality_filtered, deduplicated, near_deduplicated, _ = (
        {row["doc_id"]: row["text"] for row in rows} for rows in document_outputs
    )

    assert (
        1 not in quality_filtered
        and quality_filtered[2] == quality_filtered[3] == passage
    )
    assert quality_filtered.keys() - deduplicated.keys() == {3} and len(
        deduplicated[4]
    ) < len(quality_filtered[4]) - 0.8 * len(passage)
    assert deduplicated.keys() - near_deduplicated.keys() == {6}
    assert all(near_deduplicated[doc_id] == text for doc_id, text, _ in clean_rows)
    copy_counts = Counter(row["doc_id"] for row in results["source_mix"])
    assert {(source, copy_counts[doc_id]) for doc_id, _, source in clean_rows} == {
        ("a", 2),
        ("b", 1),
        ("b", 0),
    }
    assert (
        Counter(piece["doc_id"] for piece in packed if piece["piece"] == 0)
        == copy_counts
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_columns_on_edge_case_rows(spark, stage):
    rng = random.Random(2)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 5000)]),
        *[(None, generate_prose(rng), None)] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "removed_chunks", "size", "taken"
    )
    result_df = stage(spark, docs_df, "unused")
    assert result_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(collect_records(result_df))


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
