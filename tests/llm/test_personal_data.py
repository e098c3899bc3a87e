"""Personal data against plain patterns. Every address, number and account here is made up for the test."""

import hashlib
import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_records
from wakeline.llm import queries
from wakeline.llm.frames import read_corpus_table
from wakeline.llm.personal_data import find_personal_data, redact_personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d << i % 2, 10)) for i, d in enumerate(digits)) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    rows_by_id = collect_by_id(find_personal_data(documents(spark, enumerate(texts))))
    return [rows_by_id[doc_id]["spans"] for doc_id in range(len(texts))]


def test_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"0129..  -+@_(é😀\n",
        "a@b.c",
        "1.2.3",
        "255",
        "0000256",
        "4111 1111 1111 1111",
        "+44 20 7946",
        " order ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)),
    ]
    detected_kinds = set()
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_PATTERNS
        ] == expected_spans(text)
        detected_kinds |= {span["kind"] for span in spans}
    assert detected_kinds >= REFERENCE_PATTERNS.keys()


def test_validates_additional_pii_types_by_checksum_and_context(spark):
    expected = {
        "😀 pay GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "DE89370400440532013000": ["iban"],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        f"SSN {'far ' * 12} 123-45-6789": [],
        "routing number 123456780": ["routing"],
        "routing number 123456789": [],
        "(212) 555-0142 is my phone": ["nanp"],
        "call about order 212-555-0142": [],
        "call +1 (212) 555-0142": ["phone"],
    }
    assert [
        [span["kind"] for span in spans] for spans in collect_spans(spark, expected)
    ] == list(expected.values())


def test_context_adjusts_confidence_score(spark):
    texts = ["version 10.0.0.1", "it is 10.0.0.1", "server 10.0.0.1"]
    assert [spans[0]["score"] for spans in collect_spans(spark, texts)] == [
        0.5,
        0.7,
        1.0,
    ]


def test_very_long_texts(spark):
    texts = [
        "7" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + " @",
        "x@y" + ".z" * 200_000,
        "é a@b.example " * 40_000,
    ]
    spans_per_doc = collect_spans(spark, texts)
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 0, 1, 40_000]
    assert spans_per_doc[4][-1]["end"] == len(texts[4]) - 1


def test_detection_handles_edge_cases(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a@b.example", None), (1, None), (1, None)]), "spans"
    )
    records = collect_records(find_personal_data(docs))
    assert [len(row["spans"]) for row in records] == [1, 0, 0]
    assert_conflicting_columns_preserved(records)
    assert find_personal_data(docs.limit(0)).count() == 0


def replace_spans(text, spans):
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]]) if spans else text


def test_redaction_replaces_only_detected_spans(spark):
    rng = random.Random(2)
    fragments = [
        *" +@é😀\n\ufeff",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
        " ssn 123-45-6789 ",
    ]
    texts = [*EDGE_CASE_TEXTS, "é a@b.example " * 40_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)))
    assert not re.search("Exchange|Python", physical_plan(redacted_df))
    actual = collect_by_id(redacted_df)
    for doc_id, spans in enumerate(collect_spans(spark, texts)):
        assert (actual[doc_id]["text"], actual[doc_id]["redacted_spans"]) == (
            replace_spans(texts[doc_id], spans),
            len(spans),
        )


def test_redaction_handles_overlapping_spans_and_edge_cases(spark):
    rows = [
        (None, "x@10.0.0.1.example+44 20 7946 0958\ufeff!", None),
        (1, None),
        (1, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "wide", "ends", "redacted_spans"
    )
    records = collect_records(redact_personal_data(docs))
    expected = [
        ("[EMAIL][PHONE]\ufeff!", 3, "spans"),
        (None, 0, "spans"),
        (None, 0, "spans"),
    ]
    assert [
        (row["text"], row["redacted_spans"], row["spans"]) for row in records
    ] == expected
    assert_conflicting_columns_preserved(records)
    assert redact_personal_data(docs.limit(0)).count() == 0


def test_report_matches_reference_without_a_shuffle(spark, sample_dir):
    report_df = queries.personal_data_report(spark, sample_dir)
    assert not re.search("Exchange|Python", physical_plan(report_df))
    actual = collect_by_id(report_df)
    for doc_id, doc in collect_by_id(
        read_corpus_table(spark, sample_dir, "documents")
    ).items():
        spans = expected_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            actual[doc_id][f"n_{kind}"] == serialized_spans.count(kind)
            for kind in REFERENCE_PATTERNS
        )
