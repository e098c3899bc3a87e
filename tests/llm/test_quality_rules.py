"""Test the quality rules against a Python reference, handwritten lines and labelled documents."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import physical_plan, collect_records
from wakeline.llm import queries
from wakeline.llm.frames import read_corpus_table
from wakeline.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    assess_quality,
    filter_by_quality,
)

LOW_QUALITY_LINES = {
    "Home | News | Sport | Contact.": "navigation",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "no_sentence_end",
    "buy$$$ now### cheap***.": "punctuation_noise",
    "THIS IS ALL VERY LOUD INDEED.": "capitals",
}


def expected_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "😀",
        "#",
        "<é>",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x y " * 150_000,
        *("".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(300)),
    ]
    assessed = collect_by_id(assess_quality(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        expected = expected_metrics(text)
        assert tuple(assessed[doc_id][name] for name in METRIC_COLUMNS) == expected
        assert assessed[doc_id]["base_failed"] == (
            expected[0] < 50 or 2 * expected[4] > expected[0]
        )
        assert not (assessed[doc_id]["base_failed"] and assessed[doc_id]["kept"])


def test_removes_low_quality_lines_then_drops_documents_over_loss_threshold(spark):
    rng = random.Random(2)
    low_quality_text = "\n".join(LOW_QUALITY_LINES)
    long_text = generate_prose(rng, 20)
    short_text = generate_prose(rng, 4)
    docs_df = documents(
        spark,
        [
            (1, f"{low_quality_text}\n\n{long_text}"),
            (2, f"{low_quality_text}\n{short_text}"),
            (3, long_text),
        ],
    )
    assessed = collect_by_id(assess_quality(docs_df))
    assert assessed[1]["line_faults"] == [*LOW_QUALITY_LINES.values(), *[None] * 21]
    assert not assessed[2]["base_failed"] and not assessed[2]["kept"]
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(filter_by_quality(docs_df)).items()
    } == {1: f"\n{long_text}", 3: long_text}


def test_thresholds_are_inclusive(spark):
    docs_df = documents(spark, [(1, "abcd.\nabcd"), (2, "abcd.\nabcde")])
    assert list(
        collect_by_id(
            filter_by_quality(docs_df, QualityRules(min_words=2, max_lost_share=0.5))
        )
    ) == [1]


def test_handles_edge_case_rows(spark):
    text = generate_prose(random.Random(3))
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text, None), (1, text), (1, text), (2, None)]), "KEPT"
    )
    assessed = collect_records(assess_quality(docs_df))
    assert [row["kept"] for row in assessed] == [True, True, True, False]
    assert_conflicting_columns_preserved(assessed)
    assert filter_by_quality(docs_df).columns == docs_df.columns
    assert assess_quality(docs_df.limit(0)).count() == 0


def test_quality_report_agrees_with_labels_without_shuffle(spark, sample_dir):
    report_df = queries.quality_report(spark, sample_dir)
    assert not re.search("Exchange|Python", physical_plan(report_df))
    labelled_df = report_df.filter("n_words >= 50").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05
