"""Test licence detection on real licence texts and against brute-force Dice scoring of every template."""

import random
import re
import textwrap

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_records
from wakeline.llm import queries
from wakeline.llm.frames import read_corpus_table
from wakeline.llm.licence_templates import TEMPLATES, LICENCE_TEXTS
from wakeline.llm.licences import scan_licences

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def run_licence_scan(spark, texts, *scan_args):
    rows_by_id = collect_by_id(
        scan_licences(documents(spark, enumerate(texts)), *scan_args)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_detects_every_template_embedded_in_prose(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng)}\n{text}\n{generate_prose(rng, 60)}"
        for _, text in TEMPLATES
    ]
    assert [row["licence"] for row in run_licence_scan(spark, texts)] == [
        licence for licence, _ in TEMPLATES
    ]


def test_tolerates_formatting_spelling_and_minor_edits(spark):
    edited = " ".join(LICENCE_TEXTS["BSD-3-Clause"].split()).replace(
        "the copyright holder", "Example Ltd"
    )
    commented = textwrap.indent(textwrap.fill(edited, 50), " * ")
    expected = {
        f"/* Copyright 2020 Example Ltd\n{commented}\n */\nint main() {{}}": [
            "BSD-3-Clause"
        ],
        "We made it. This tool is released under the terms of the MIT licence! Enjoy.": [
            "MIT"
        ],
        "Licensed under CC BY 4.0.\nReleased under the GNU General Public License v2": [
            "CC-BY-4.0",
            "GPL-2.0",
        ],
        "She studied at MIT and holds a license to fish under the bridge.": [],
        generate_prose(random.Random(2), 20_000)
        + "\nReleased under the ISC License": ["ISC"],
    }
    assert [row["licences"] for row in run_licence_scan(spark, list(expected))] == list(
        expected.values()
    )


def test_size_filter_does_not_prune_valid_matches(spark):
    rng = random.Random(3)

    def bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    def generate_phrase():
        return " ".join(rng.choices("abcd", k=rng.randint(2, 14)))

    templates = [(f"T{n:02}", generate_phrase()) for n in range(40)]
    texts = [generate_phrase() for _ in range(400)]
    for text, row in zip(texts, run_licence_scan(spark, texts, templates, 0.7)):
        doc_bigrams = bigrams(text)
        neg_dice, licence = min(
            (
                -2
                * len(doc_bigrams & bigrams(t))
                / (len(doc_bigrams) + len(bigrams(t))),
                n,
            )
            for n, t in templates
        )
        assert (row["licence"], row["dice"]) == (
            (licence, -neg_dice) if -neg_dice >= 0.7 else (None, None)
        )


def test_handles_edge_cases(spark):
    rows = [
        (None, "All rights reserved", None),
        *((1, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "dice")
    records = collect_records(scan_licences(docs))
    assert [(row["dice"], len(row["licences"])) for row in records] == [(1.0, 1)] + [
        (None, 0)
    ] * (len(rows) - 1)
    assert_conflicting_columns_preserved(records)
    assert scan_licences(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="fewer than two words"):
        scan_licences(docs, [("X", "word")])


def test_detects_all_corpus_notices_without_a_shuffle(spark, sample_dir):
    report_df = queries.licence_scan(spark, sample_dir)
    assert not re.search("Exchange|Python", physical_plan(report_df))
    actual = collect_by_id(report_df)
    for doc_id, doc in collect_by_id(
        read_corpus_table(spark, sample_dir, "documents")
    ).items():
        assert set(actual[doc_id]["licences"]) == {
            licence for text, licence in NOTICES.items() if text in doc["text"]
        }
