"""Detect licences by matching passages to templates using the Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import evaluate_once
from wakeline.llm.frames import pack_columns, unpack_columns
from wakeline.llm.licence_templates import TEMPLATES
from wakeline.llm.text import index_range, let, quoted

MIN_DICE = 0.8

SENTENCE_BREAK = r"[\n.!?](?:(?<=\n)|\s)"

# Regexes that map equivalent phrasings to a canonical form. Applied after lowercasing and stripping punctuation.
NORMALIZATION_RULES = {
    r"licenc": "licens",
    r"\b(?:this \w+ is )?(?:licensed|released|distributed|available) under(?: the terms of)?": "licensed under",
    r"\bv ?(?=\d)": "version ",
}


def _split_sentences(text: str) -> str:
    """Return SQL that splits text into normalised, lowercase lines and sentences, replacing punctuation with spaces."""
    cleaned = rf"trim(regexp_replace(sentence, r'[^\p{{L}}\p{{N}}]+', ' '))"
    canonical = "sentence"
    for pattern, replacement in NORMALIZATION_RULES.items():
        canonical = (
            f"regexp_replace({canonical}, {quoted(pattern)}, {quoted(replacement)})"
        )
    sentences = f"transform(split(lower(coalesce({text}, '')), {quoted(SENTENCE_BREAK)}), sentence -> {cleaned})"
    return f"transform({sentences}, sentence -> IF(sentence RLIKE r'licenc| under|[0-9]', {canonical}, sentence))"


def _join_sentences(sentences: str) -> str:
    return f"concat_ws(' ', array_remove({sentences}, ''))"


def _bigrams(passage: str) -> str:
    bigrams = f"transform({index_range('size(terms) - 1')}, i -> concat(terms[i], ' ', terms[i + 1]))"
    return let("terms", f"split({passage}, ' ')", bigrams)


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, list[str]]]:
    """Return each template's distinct bigrams, normalised with the same expressions as the documents."""
    values = ", ".join(
        f"({quoted(licence)}, {quoted(text)})" for licence, text in templates
    )
    bigrams_expr = (
        f"array_distinct({_bigrams(_join_sentences(_split_sentences('text')))})"
    )
    bigram_sets = spark.sql(
        f"SELECT licence, {bigrams_expr} FROM VALUES {values} AS templates(licence, text)"
    ).collect()
    if too_short := [licence for licence, bigrams in bigram_sets if not bigrams]:
        raise ValueError(f"A template of {too_short[0]} has fewer than two words")
    return bigram_sets


def _candidate_passages(is_template_bigram: str) -> str:
    """Return SQL for sentences of mostly template bigrams, runs of them, and the full text if they are half or more."""
    is_candidate = let(
        "pairs",
        _bigrams("sentence"),
        f"2 * size(filter(pairs, pair -> {is_template_bigram})) >= size(pairs)",
    )
    runs = rf"transform(split({_join_sentences('marked')}, '\n'), run -> trim(run))"
    full_text = f"IF(2 * length({_join_sentences('legal')}) >= length(whole), array(whole), array())"
    passages = f"concat(legal, {runs}, {let('whole', _join_sentences('sentences'), full_text)})"
    passages = let(
        "legal",
        r"array_remove(marked, '\n')",
        f"array_distinct(filter({passages}, p -> contains(p, ' ')))",
    )
    return let(
        "marked",
        rf"transform(sentences, sentence -> IF({is_candidate}, sentence, '\n'))",
        passages,
    )


def _best_template(
    passage: str, templates: str, is_template_bigram: str, min_dice: float
) -> str:
    """Return SQL for the negated Dice score and ``licence`` of a passage's best match, or null if below ``min_dice``.

    The intersection size is bounded by both the template size and the number of passage bigrams found in any template.
    Templates that cannot reach ``min_dice`` even at this upper bound are pruned before computing intersections.
    """
    total_size = "(size(own) + size(t.bigrams))"
    candidates = f"filter({templates}, t -> 2 * least(size(known), size(t.bigrams)) / {total_size} >= {min_dice}D)"
    dice = f"2 * size(array_intersect(t.bigrams, known)) / {total_size}"
    scored = f"transform({candidates}, t -> named_struct('negated', -{dice}, 'licence', t.licence))"
    best_match = f"array_min(filter({scored}, s -> -s.negated >= {min_dice}D))"
    return let(
        "own",
        f"array_distinct({_bigrams(passage)})",
        let("known", f"filter(own, pair -> {is_template_bigram})", best_match),
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences declared anywhere in each document, given (identifier, template text) pairs.

    Each passage matches its closest template if their Dice coefficient is at least ``min_dice``. Adds ``licences``, the
    distinct identifiers sorted by descending score and then alphabetically, and the top match's ``licence`` and
    ``dice``. If nothing matches, as with null or empty text, ``licences`` is empty and the other two are null. Each row
    is scanned in full and independently, without a shuffle.
    """
    bigram_sets = _template_bigrams(docs.sparkSession, templates)
    template_structs = (
        f"named_struct('licence', {quoted(licence)}, 'bigrams', array({', '.join(map(quoted, bigrams))}))"
        for licence, bigrams in bigram_sets
    )
    is_template_bigram = f"pair IN ({', '.join(sorted({quoted(bigram) for _, bigrams in bigram_sets for bigram in bigrams}))})"
    best_match = _best_template(
        "passage", f"array({', '.join(template_structs)})", is_template_bigram, min_dice
    )
    passages = let(
        "sentences", _split_sentences("text"), _candidate_passages(is_template_bigram)
    )
    matches = (
        f"sort_array(array_compact(transform({passages}, passage -> {best_match})))"
    )
    return unpack_columns(
        evaluate_once(pack_columns(docs, text="text"), matches=matches),
        licence="get(matches, 0).licence",
        dice="-get(matches, 0).negated",
        licences="array_distinct(matches.licence)",
    )
