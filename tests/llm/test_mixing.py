"""Test source mixing targets, apportionment and block selection against Python reference implementations."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_rows, collect_records, collect_sorted_rows, settings
from wakeline.llm import mixing, queries

RECIPE = mixing.MixConfig(scale=1.5, max_epochs=2, block_tokens=8, shard_blocks=100)


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: budget * w / sum(weights[o] for o in sources if o not in capped)
            for s, w in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in sources
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def assert_mix(records, block_tokens):
    sizes, selected_tokens = Counter(), Counter()
    for row in records:
        sizes[row["source"]] += row["size"]
        selected_tokens[row["source"]] += row["taken"]
    targets = expected_targets(sizes)
    for row in records:
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert abs(selected_tokens[row["source"]] - row["target"]) <= block_tokens


def build_mix_plan(docs, config=RECIPE):
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, (3, 1, 2)), config
    )


@pytest.mark.parametrize("blocks", [3, 500])
def test_apportionment_matches_sainte_lague_method(spark, blocks):
    rng = random.Random(blocks)
    targets = {
        f"s{n:02}": rng.choice([0.0, 10.0, 30.0, rng.uniform(1, 400)])
        for n in range(40)
    }
    allocations = dict.fromkeys(targets, 0)
    for _ in range(blocks):
        allocations[
            max(
                targets,
                key=lambda source: targets[source] / (2 * allocations[source] + 1),
            )
        ] += 1
    sources_df = spark.createDataFrame(
        list(targets.items()), "source STRING, target DOUBLE"
    )
    assert_rows(
        mixing.apportion(sources_df, blocks).select("source", "blocks"),
        allocations.items(),
    )


def test_mixes_corpus_with_edge_cases(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, "", "Z", "a", "é", "\uffff", "😀"]
    rows = [
        (doc_id, "word " * rng.randint(0, 60), rng.choice(sources))
        for doc_id in range(400)
    ]
    rows += [
        *((None, text, "a") for text in EDGE_CASE_TEXTS),
        *rows[:5],
        (900, "w " * 5000, "long"),
        (901, None, "blank"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "size", "target")
    plan = build_mix_plan(docs)
    records = collect_records(mixing.select_blocks(docs, plan))
    assert len(records) == len(rows) and all(
        row["size"] == len(split_into_words(row["text"])) for row in records
    )
    assert_mix(records, RECIPE.block_tokens)
    assert_conflicting_columns_preserved(records)

    token_counts = Counter()
    for row in records:
        for span in row["spans"]:
            assert 0 <= span["start"] < span["start"] + span["length"] <= row["size"]
            token_counts[row["source"], span["shard"]] += span["length"]
    assert plan.shards > 10
    assert all(
        -(-token_counts[source, shard] // 8) == quota
        for source, shard, quota in collect_sorted_rows(plan.quotas())
    )

    mixed_df = mixing.mixed_documents(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = [
        (r["doc_id"], r["text"])
        for r in records
        if r["size"]
        for _ in range(int(r["taken"] / r["size"] + 0.5))
    ]
    assert_rows(mixed_df.select("doc_id", "text"), expected)


def test_cutoff_within_duplicate_rows_selects_a_subset(spark):
    docs = documents(spark, [(1, "w " * 8)] * 20)
    assert mixing.mixed_documents(docs, build_mix_plan(docs)).count() == 30


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_text_selects_no_tokens(spark, rows):
    docs = documents(spark, rows)
    assert_rows(
        mixing.select_blocks(docs, build_mix_plan(docs)).select("target", "taken"),
        [(0.0, 0)] * len(rows),
    )


def test_excludes_unweighted_sources_and_caps_others_at_max_epochs(spark):
    docs = documents(spark, [(1, "w " * 80, "a"), (2, "w " * 800, "b")])
    plan = mixing.plan_mix(
        docs,
        spark.createDataFrame([("a", 1.0)], "source STRING, weight DOUBLE"),
        RECIPE,
    )
    assert_rows(
        mixing.select_blocks(docs, plan).select("doc_id", "taken"), [(1, 160), (2, 0)]
    )


def test_mix_is_deterministic_across_partition_counts(spark, sample_dir):
    records = collect_records(queries.source_mix(spark, sample_dir))
    assert_mix(records, 64)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            queries.source_mix(spark, sample_dir),
            [tuple(row.values()) for row in records],
        )
