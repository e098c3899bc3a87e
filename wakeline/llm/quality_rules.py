"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much of their text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once, with_columns
from wakeline.llm.frames import pack_columns, unpack_columns
from wakeline.llm.text import (
    any_phrase_pattern,
    has_word,
    index_range,
    let,
    lines,
    quoted,
    words,
)

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]"""
NOISE = r"[#*$%&<>{}~^=]|[!?]{2}"
MENU_SEPARATOR = r"[|•·›]| [>»/] "

# Lowercase regex patterns for common web page boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie (?:policy|settings)",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "read more",
    "share (?:on|this)",
    "sign (?:in|up)",
    "skip to (?:main )?content",
    "subscribe to our",
    "terms (?:and conditions|of service|of use)",
    "uses? cookies",
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Line-level shares are fractions of the line's character count."""

    max_noise_share: float = 0.05
    max_capital_share: float = 0.5
    max_separator_share: float = 0.03
    max_boilerplate_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3

    def line_fault(self, line: str) -> str:
        """Return a SQL expression for the name of the first rule a line violates, or null if it passes or is blank."""

        def exceeds_share(pattern: str, max_share: float, min_count: int) -> str:
            return f"regexp_count({line}, {quoted(pattern)}) > greatest({max_share} * length({line}), {min_count - 1})"

        has_boilerplate = (
            f"lower({line}) RLIKE {any_phrase_pattern(self.boilerplate)}"
            if self.boilerplate
            else "false"
        )
        return f"""CASE
            WHEN NOT {has_word(line)} THEN NULL
            WHEN {exceeds_share(MENU_SEPARATOR, self.max_separator_share, 2)} THEN 'navigation'
            WHEN length({line}) <= {self.max_boilerplate_chars} AND {has_boilerplate} THEN 'boilerplate'
            WHEN NOT {line} RLIKE {quoted(SENTENCE_END)} THEN 'no_sentence_end'
            WHEN {exceeds_share(NOISE, self.max_noise_share, 3)} THEN 'punctuation_noise'
            WHEN {exceeds_share(r"\p{Lu}", self.max_capital_share, 10)} THEN 'capitals'
        END"""


def _duplicates_by_key(array_expr: str, key_template: str) -> str:
    """Return a SQL expression for the array elements whose key occurs more than once.

    ``key_template`` is a format string that extracts an element's key. Sorting the elements must order them by key.
    """
    item_key = key_template.format("item")
    is_duplicate = f"{item_key} <=> {key_template.format('get(sorted, i - 1)')} OR {item_key} <=> {key_template.format('get(sorted, i + 1)')}"
    return let(
        "sorted",
        f"sort_array({array_expr})",
        f"filter(sorted, (item, i) -> {is_duplicate})",
    )


def _repeat_word_count(word_array: str) -> str:
    """Return a SQL expression that counts the words covered by repeated trigrams.

    Each trigram's hash (high bits) and position (low bits) are packed into one integer for fast sorting. Only trigrams
    with matching hashes are then sorted and compared as text.
    """
    trigram = f"{word_array}[at], {word_array}[at + 1], {word_array}[at + 2]"
    packed_hashes = f"transform({index_range(f'size({word_array}) - 2')}, at -> xxhash64({trigram}) & ~{_POSITION_MASK}L | at)"
    candidates = _duplicates_by_key(packed_hashes, "shiftright({}, 31)")
    starts = f"transform({candidates}, tag -> int(tag & {_POSITION_MASK}))"
    candidate_trigrams = f"transform({starts}, at -> named_struct('gram', concat_ws(' ', {trigram}), 'at', at))"
    word_positions = f"transform({_duplicates_by_key(candidate_trigrams, '{}.gram')}, hit -> array(hit.at, hit.at + 1, hit.at + 2))"
    return f"size(array_distinct(flatten({word_positions})))"


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    df = evaluate_once(
        pack_columns(docs, text="coalesce(text, '')"),
        words=words("text"),
        lines=lines("text"),
    )
    non_blank_lines = f"filter(lines, line -> {has_word('line')})"
    df = evaluate_once(
        df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(regexp_count(text, {quoted(SYMBOL)}))",
        n_dup_lines=let(
            "worded",
            non_blank_lines,
            "bigint(size(worded) - size(array_distinct(worded)))",
        ),
        n_repeat_words=f"bigint({_repeat_word_count('words')})",
        line_faults=f"transform(lines, line -> {rules.line_fault('line')})",
    )
    df = evaluate_once(
        df,
        clean_text=r"concat_ws('\n', filter(lines, (line, i) -> line_faults[i] IS NULL))",
    )
    df = with_columns(
        df,
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        lost_share="(length(text) - length(clean_text)) / greatest(length(text), 1)",
    )
    return with_columns(
        df, kept=f"NOT base_failed AND lost_share <= {rules.max_lost_share}"
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate each document independently, without a shuffle, and add the following columns.

    - Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated trigrams).
    - ``base_failed``: whether the text is too short or too repetitive, regardless of the line-level rules.
    - ``line_faults``: the rule each line violates, or null. ``clean_text``: the remaining lines.
    - ``lost_share``: the fraction of characters removed.
    - ``kept``: whether ``base_failed`` is false and ``lost_share`` is within its threshold.

    Null text is treated as empty: all metrics are 0 and the document fails. Texts are never truncated, thresholds are
    inclusive, and duplicate rows get identical results.
    """
    return unpack_columns(
        _with_quality_metrics(docs, rules),
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "lost_share",
        "line_faults",
        "clean_text",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with their original columns and cleaned ``text``."""
    return unpack_columns(
        _with_quality_metrics(docs, rules).filter("kept"), text="clean_text"
    )
