"""Test URL verdicts against a linear scan of all rules. The URLs are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows
from wakeline.llm import bloom, frames, queries
from wakeline.llm.settings import URL_RULES
from wakeline.llm.url_filter import classify_urls

RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def expected_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(h + p), len(h), h + p, v)
        for v, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def run_url_filter(spark, pages, rules=URL_RULES, blocked=(), **kwargs):
    return classify_urls(
        with_conflicting_columns(
            spark.createDataFrame(pages, "page_id BIGINT, url STRING"),
            "host",
            "verdict",
            "keys",
        ),
        spark.createDataFrame(rules, "verdict STRING, host STRING, path STRING"),
        spark.createDataFrame([(url,) for url in blocked], "url STRING"),
        **kwargs,
    )


@pytest.mark.parametrize("filter_bytes", [bloom.MAX_BYTES, 64])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", filter_bytes)
    rng = random.Random(1)
    rules = [
        *URL_RULES,
        ("block", "a.org", ""),
        ("allow", "org", "/e"),
        ("allow", "net", "/es/"),
    ]
    host_labels = [
        "www",
        "Example",
        "example",
        "COM",
        "com",
        "net",
        "org",
        "a",
        "É",
        "",
    ]
    suffixes = ["/", "/en/", "/es/", "e", "?", "#"]

    def generate_url():
        host = ".".join(rng.choices(host_labels, k=rng.randint(1, 4)))
        scheme = rng.choice(["http://", "://", "x?://", "", "a://b://"])
        return scheme + host + "".join(rng.choices(suffixes, k=rng.randint(0, 3)))

    pages = [
        *enumerate(
            [
                None,
                "",
                "http://a.com:80/",
                "h://" + "a." * 50_000 + "com/",
                *(generate_url() for _ in range(3000)),
            ]
        )
    ]
    pages += [*pages[:200], (None, "http://example.com/en/\n"), (None, None)]
    unrelated_urls = [f"http://elsewhere.example/{n}" for n in range(2000)]
    result_df = run_url_filter(
        spark, pages, rules, unrelated_urls, max_filter_bytes=filter_bytes
    )
    assert_rows(
        result_df.select(RESULT_COLUMNS),
        [(page_id, *expected_verdict(url, rules)) for page_id, url in pages],
    )


def test_blocklist_matches_normalized_urls_unless_allowed_by_rule(spark):
    expected = {
        "https://WWW.Bad.example:443/a/?y=2&utm_source=feed&x=1#top": "block",
        "http://user@bad.example/a?x=1&y=2": "block",
        "http://bad.example/A?x=1&y=2": "allow",
        "http://bad.example/a": "allow",
        "http://bad.example.com/de/": "allow",
    }
    blocked = [
        "http://bad.example/a?x=1&y=2",
        "http://bad.example.com/de/",
        None,
        "no scheme",
    ]
    result_df = run_url_filter(
        spark, list(enumerate([*expected, "no scheme"])), blocked=blocked
    )
    assert_rows(
        result_df.select("page_id", "verdict"), enumerate([*expected.values(), "allow"])
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("xxhash64(id) AS hash")
    bloom_filter = bloom.build_filter(hashes_df, 20_000)
    assert bloom.might_contain(
        bloom_filter, hashes_df.toArrow()["hash"].to_numpy()
    ).all()
    assert (
        bloom.might_contain(
            bloom_filter, np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
        ).mean()
        < 0.005
    )


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, []).count() == 0
    assert_rows(
        run_url_filter(spark, [(1, "http://a/b")], rules=[]).select(RESULT_COLUMNS),
        [(1, "a", "/b", None, "allow")],
    )


def test_classifies_all_pages(spark, sample_dir):
    pages = (
        frames.read_corpus_table(spark, sample_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    expected = [(page_id, *expected_verdict(url, URL_RULES)) for page_id, url in pages]
    assert_rows(
        queries.url_verdicts(spark, sample_dir).select(RESULT_COLUMNS), expected
    )
