"""Classify URLs using host and path rules and a URL blocklist, both of which can be arbitrarily large.

A Bloom filter rules out most URLs before any shuffle. Only possible matches go through an exact hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.llm import bloom
from wakeline.llm.frames import broadcast_if_small
from wakeline.llm.text import ascii_lower, let, quoted
from wakeline.sources.scratch import materialize_with_metric

# Query parameters used only for referral tracking.
TRACKING_PARAMETER = (
    r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid|ref)(?:=|$)"
)

_URL_PARTS_PATTERN = quoted(r"://([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?")


def url_host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(f"regexp_extract(coalesce({url}, ''), {_URL_PARTS_PATTERN}, 1)")


def url_path(url: str) -> str:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return f"regexp_extract(coalesce({url}, ''), {_URL_PARTS_PATTERN}, 2)"


def canonical_url(url: str) -> str:
    """Canonicalize a URL. The result is null if the URL has no host.

    Removes the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters, and sorts
    the remaining query parameters.
    """
    host = rf"regexp_replace(substring_index({url_host(url)}, '@', -1), r'^www\.|\.?(?::80|:443)?\z', '')"
    params = f"split(regexp_extract({url}, {_URL_PARTS_PATTERN}, 3), '&')"
    filtered_params = (
        f"filter({params}, p -> p != '' AND NOT p RLIKE {quoted(TRACKING_PARAMETER)})"
    )
    query = f"concat_ws('&', sort_array({filtered_params}))"
    canonical = f"concat_ws('?', concat(site, trim(TRAILING '/' FROM {url_path(url)})), IF(query = '', NULL, query))"
    return let("site", host, f"IF(site = '', NULL, {let('query', query, canonical)})")


def _build_rule_table(rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Union the rules and blocklist into a table with one ``verdict`` per ``key``. Blocklist keys have a null path."""
    validated = "IF(verdict IN ('allow', 'block'), verdict, raise_error('A rule must say allow or block')) AS verdict"
    valid_rules = rules.filter("host != ''").selectExpr(
        f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", validated
    )
    blocklist = blocked.selectExpr(
        f"{canonical_url('url')} AS host", "string(NULL) AS path", "'block' AS verdict"
    )
    entries = valid_rules.unionByName(blocklist.filter("host IS NOT NULL"))
    return entries.groupBy(*named(key="struct(host, path)")).agg(
        *named(verdict="max(verdict)")
    )


def _lookup_keys_expr(entries: DataFrame) -> str:
    """Build a URL's candidate join keys: each (domain suffix, path prefix) pair, plus the canonical URL.

    Only domain depths and path lengths that occur in the rules are used, so both are bounded by the longest rule.
    """
    agg_exprs = (
        r"collect_set(size(split(key.host, r'\.')))",
        "collect_set(length(key.path))",
    )
    stats = entries.filter("key.path IS NOT NULL").selectExpr(*agg_exprs).first()
    depths, lengths = (
        f"CAST(array({', '.join(map(str, sorted(values)))}) AS ARRAY<INT>)"
        for values in stats
    )
    domains = (
        f"array_distinct(transform({depths}, n -> substring_index(host, '.', -n)))"
    )
    prefixes = (
        f"transform(filter({lengths}, n -> n <= length(path)), n -> left(path, n))"
    )
    pairs = f"flatten(transform({domains}, d -> transform({prefixes}, b -> named_struct('host', d, 'path', b))))"
    return (
        f"array_append({pairs}, named_struct('host', canonical, 'path', string(NULL)))"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked: DataFrame,
    max_filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed`` for each page.

    A rule has a ``host``, a ``path`` and a ``verdict`` (allow or block). It matches pages on that host or any subdomain
    by path prefix. The longest matching rule takes precedence; ties go to the longer host, then to block. If no rule
    matches, a page is blocked if its canonical URL is ``listed`` as a ``url`` in ``blocked``, and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Rules and blocked URLs without a
    host are ignored. Duplicate rows are preserved, and ids may be null.
    """
    size_expr = "sum(128 + 2 * octet_length(concat_ws('', key.host, key.path)))"
    entries, size_bytes = materialize_with_metric(
        _build_rule_table(rules, blocked), "url-list", size_expr
    )
    probe = bloom.build_membership_udf(
        entries.selectExpr("xxhash64(key) AS hash"), entries.count(), max_filter_bytes
    )

    url_parts = {
        "host": url_host("url"),
        "path": url_path("url"),
        "canonical": canonical_url("url"),
    }
    page_cols = ["page_id", *url_parts]
    df = evaluate_once(
        evaluate_once(pages.select("page_id", "url"), **url_parts),
        keys=_lookup_keys_expr(entries),
    )
    df = df.withColumn(
        "possible", probe(F.expr("transform(keys, key -> xxhash64(key))"))
    )
    df = evaluate_once(df, keys="filter(keys, (key, i) -> possible[i])")

    candidates = df.selectExpr(*page_cols, "posexplode(keys) AS (position, key)")
    candidates = candidates.join(
        broadcast_if_small(entries.hint("shuffle_hash"), size_bytes), "key", "left"
    )
    rule = "concat(key.host, key.path)"
    ranked_rule = f"struct(length({rule}), length(key.host), {rule} AS rule, verdict)"
    page_matches = candidates.groupBy(page_cols).agg(
        *named(
            copies="count_if(position = 0)",
            best=f"max(IF(verdict IS NOT NULL AND key.path IS NOT NULL, {ranked_rule}, NULL))",
            listed="bool_or(verdict IS NOT NULL AND key.path IS NULL)",
        )
    )
    verdict = "coalesce(best.verdict, IF(listed, 'block', 'allow'))"
    classified_df = with_columns(
        page_matches,
        rule="best.rule",
        verdict=verdict,
        copy="explode(sequence(1, copies))",
    )
    unmatched_df = with_columns(
        df.filter("size(keys) = 0"),
        rule="string(NULL)",
        verdict="'allow'",
        listed="false",
    )
    output_cols = ["page_id", "host", "path", "rule", "verdict", "canonical", "listed"]
    return classified_df.select(output_cols).unionByName(
        unmatched_df.select(output_cols)
    )
