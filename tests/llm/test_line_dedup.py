"""Test content-defined chunking, and compare chunk and passage deduplication with a brute-force search."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_prose,
    sentence,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_rows, collect_records
from wakeline.llm import frames
from wakeline.llm.line_dedup import line_chunks, remove_repeated_chunks


def collect_chunks(docs, **settings):
    rows_by_id = collect_by_id(
        docs.selectExpr("doc_id", f"{line_chunks('text', **settings)} AS chunks")
    )
    return {doc_id: rows_by_id[doc_id]["chunks"] for doc_id in sorted(rows_by_id)}


def find_repeated_passage_lines(texts):
    """Return the line indexes of duplicate passages for each text.

    A duplicate passage is a run of lines with over 50 words and an earlier, non-overlapping occurrence.
    Only runs of up to 16 lines are checked.
    """
    first_seen, duplicate_lines = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        word_counts = [len(split_into_words(line)) for line in lines]
        duplicate_lines.append(set())
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + 16, len(lines)) + 1):
                is_passage = (
                    word_counts[start]
                    and word_counts[stop - 1]
                    and sum(word_counts[start:stop]) > 50
                )
                if is_passage and first_seen.setdefault(
                    tuple(lines[start:stop]), (doc_id, stop)
                ) <= (doc_id, start):
                    duplicate_lines[doc_id].update(range(start, stop))
    return duplicate_lines


@pytest.mark.parametrize("settings", [{}, {"window": 3, "min_lines": 4}])
def test_chunking_is_lossless_and_shift_resistant(spark, settings):
    rng = random.Random(1)
    text = generate_prose(rng, 300)
    original, shifted = collect_chunks(
        documents(spark, enumerate([text, f"{sentence(rng)}\n{text}"])), **settings
    ).values()
    assert [line for chunk in original for line in chunk] == text.split("\n")
    assert (
        min(map(len, original)) >= settings.get("min_lines", 2) and len(original) > 30
    )
    assert original[2:] == shifted[2 - len(original) :]


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, -1])
def test_removes_duplicates_and_keeps_first_occurrences(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(2)
    passages = [generate_prose(rng, rng.randint(1, 25)) for _ in range(12)] + [
        "",
        "\n\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join([generate_prose(rng, 2), *rng.choices(passages, k=3)])
            for _ in range(60)
        ),
    ]
    texts += [texts[-1], texts[-1].upper(), "\n".join(passages * 300)]
    docs = documents(spark, enumerate(texts))
    seen = set()
    expected = []
    duplicate_lines = find_repeated_passage_lines(texts)
    for doc_id, chunks in collect_chunks(docs).items():
        output_lines, removed_counts, start = [], [], 0
        for chunk in map(tuple, chunks):
            is_duplicate = (
                sum(bool(split_into_words(line)) for line in chunk) >= 2
                and chunk in seen
            )
            retained = (
                []
                if is_duplicate
                else [
                    line
                    for i, line in enumerate(chunk, start)
                    if i not in duplicate_lines[doc_id]
                ]
            )
            output_lines += retained
            removed_counts.append(len(chunk) - len(retained))
            start += len(chunk)
            seen.add(chunk)
        expected.append(
            (
                doc_id,
                "\n".join(output_lines) if any(removed_counts) else texts[doc_id],
                sum(map(bool, removed_counts)),
                sum(removed_counts),
            )
        )
    assert sum(row[2] > 0 for row in expected) > 40
    assert_rows(remove_repeated_chunks(docs.select("doc_id", "text")), expected)


def test_removes_entire_duplicate_passage_from_later_documents(spark):
    rng = random.Random(4)
    word_count_cases = [[50 // count + 1] * count for count in range(1, 9)]
    word_count_cases += [
        [2, 3, 60, 3, 2],
        [1, 50],
        [50, 1],
        [25, *[0] * 80, 26],
        [1] * 51,
    ]
    texts, expected = [], []
    for word_counts in word_count_cases:
        passage = [
            sentence(rng, num_words) if num_words else "" for num_words in word_counts
        ]
        for occurrence in range(16):
            before, after = (
                [sentence(rng) for _ in range(count)]
                for count in divmod(15 - occurrence, 4)
            )
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if occurrence else texts[-1])
    result_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_rows(result_df.select("doc_id", "text"), list(enumerate(expected)))


def test_deduplication_within_a_document_keeps_one_complete_passage(spark):
    rng = random.Random(5)
    half, short, long = (sentence(rng, num_words) for num_words in (30, 50, 51))
    texts = [
        f"{half}\n{half}\n{half}",
        f"{short}\nBetween.\n{short}",
        f"{long}\nBetween.\n{long}",
    ]
    result_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "text"),
        list(enumerate([*texts[:2], f"{long}\nBetween."])),
    )


def test_preserves_single_short_duplicate_line(spark):
    rng = random.Random(3)
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_prose(rng, 3)}\nSee you.\n{generate_prose(rng, 3)}")
            for doc_id in range(20)
        ],
    )
    assert remove_repeated_chunks(docs).filter("removed_lines > 0").isEmpty()


def test_handles_edge_cases(spark):
    rows = [
        (None, "a\nb"),
        (1, "a\nb"),
        (2, "c\nd"),
        (2, "c\nd"),
        (3, "c\nd"),
        (3, "e\nf"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_lines")
    result_df = remove_repeated_chunks(docs)
    assert_rows(
        result_df.select("doc_id", "text"),
        [rows[0], (1, ""), *rows[2:4], (3, ""), *rows[5:]],
    )
    assert_conflicting_columns_preserved(collect_records(result_df))
    assert remove_repeated_chunks(docs.limit(0)).count() == 0
