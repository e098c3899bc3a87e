"""Detect and redact personal data (PII) using regex matching, validation and context-based scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once
from wakeline.llm.frames import pack_columns, unpack_columns
from wakeline.llm.text import any_phrase_pattern, let, quoted, running_sums

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2


def _digits_only(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _checksum_expr(digits: str, term: str) -> str:
    """Return SQL that sums ``term`` over ``digits``, where ``d`` is a digit and ``i`` is its index from the right."""
    values = f"transform(split(reverse({digits}), ''), c -> ascii(c) - 48)"
    return f"aggregate(transform({values}, (d, i) -> {term}), 0, (a, b) -> a + b)"


def passes_luhn(digits: str) -> str:
    """Return a SQL predicate for the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    return f"{_checksum_expr(digits, 'IF(i % 2 = 0, d, IF(d < 5, 2 * d, 2 * d - 9))')} % 10 = 0"


def passes_routing_check(digits: str) -> str:
    """Return a SQL predicate for the 3-7-1 checksum of an ABA routing number."""
    return f"{_checksum_expr(digits, 'd * array(1, 7, 3)[i % 3]')} % 10 = 0"


def passes_mod_97(iban: str) -> str:
    """Return a SQL predicate for the mod-97 checksum (ISO 7064) of an uppercase IBAN without spaces."""
    char_codes = f"transform(split(concat(substring({iban}, 5), left({iban}, 4)), ''), c -> ascii(c))"
    return f"aggregate({char_codes}, 0, (rest, c) -> IF(c < 65, rest * 10 + c - 48, rest * 100 + c - 55) % 97) = 1"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of personal data.

    Candidates are the leftmost non-overlapping matches of ``pattern``, which only runs on texts that pass the ``cue``
    prefilter. ``valid`` is a SQL predicate on the matched text, ``found``. A valid match has a base ``score``, which
    is raised by nearby positive context (``hints``) and lowered by nearby negative context (``doubts``).
    """

    kind: str
    pattern: str
    score: float
    hints: tuple[str, ...]
    doubts: tuple[str, ...] = ("dummy", "example", "sample")
    valid: str = "true"
    cue: str = "has_digit"


_NUMBER_NEGATIVE_CONTEXT = ("invoice", "isbn", "order", "serial", "sku", "tracking")
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "t[eé]l",
    "t[eé]l[eé](?:fono?|phone)",
)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
# The first five recognizers reach MIN_SCORE even with negative context; the others need positive context.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        hints=("contact", "correo", "courriel", "e-?mail", "kontakt", "write"),
        cue="contains(text, '@')",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        hints=("address", "client", "host", "ip", "login", "server"),
        doubts=("build", "release", "section", "version"),
        valid=r"forall(split(found, r'\.'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.7,
        hints=(
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid=let(
            "digits",
            _digits_only("found"),
            f"length(digits) BETWEEN 12 AND 19 AND {passes_luhn('digits')}",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        hints=_PHONE_CONTEXT_WORDS,
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid=f"length({_digits_only('found')}) BETWEEN 9 AND 15",
        cue="has_digit AND contains(text, '+')",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        hints=("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
        valid=let(
            "account",
            "replace(found, ' ')",
            f"length(account) >= 15 AND {passes_mod_97('account')}",
        ),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]\w)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        hints=("social security", "ssn", "taxpayer"),
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid="NOT found RLIKE '^(000|666|9)|-00-|-0000'",
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w-]\w)[0-9]{8}(?![\w-])",
        score=0.3,
        hints=("aba", "bank", "routing", "wire"),
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid=passes_routing_check("found"),
    ),
    Recognizer(
        "nanp",
        r"[(2-9](?<![\w+.-].)(?<![0-9] .)(?:[2-9][0-9]{2}\) ?|[0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}(?![\w-])",
        score=0.3,
        hints=_PHONE_CONTEXT_WORDS,
        doubts=_NUMBER_NEGATIVE_CONTEXT,
    ),
)

_SPANS_TYPE = (
    "ARRAY<STRUCT<start: INT, precedence: INT, end: INT, kind: STRING, score: DOUBLE>>"
)


def _utf32_substring(start: str, end: str) -> str:
    """Return SQL that slices ``wide``, the UTF-32 encoded text. Unlike UTF-8, it can be indexed without a scan."""
    return f"substring(wide, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"


def _score(recognizer: Recognizer) -> str:
    before = _utf32_substring(
        f"greatest(span.start - {CONTEXT_CHARS}, 0)", "span.start"
    )
    after = _utf32_substring("span.end", f"span.end + {CONTEXT_CHARS}")
    score = f"{recognizer.score}D"
    for phrases, adjustment in (
        (recognizer.hints, POSITIVE_CONTEXT_BONUS),
        (recognizer.doubts, -NEGATIVE_CONTEXT_PENALTY),
    ):
        if phrases:
            score += (
                f" + IF(nearby RLIKE {any_phrase_pattern(phrases)}, {adjustment}D, 0D)"
            )
    context = (
        f"lower(concat(decode({before}, 'UTF-32'), ' ', decode({after}, 'UTF-32')))"
    )
    return let("nearby", context, f"round(least({score}, 1D), 6)")


def _match_spans_expr(recognizer: Recognizer, precedence: int) -> str:
    """Return SQL for a recognizer's valid match spans. End offsets are cumulative sums of gap and match lengths."""
    pattern = quoted(recognizer.pattern)
    segment_lengths = let(
        "gaps",
        f"split(text, {pattern}, -1)",
        "transform(matches, (m, k) -> length(gaps[k]) + length(m))",
    )
    offsets = "transform(confirmed, k -> named_struct('start', ends[k] - length(matches[k]), 'end', ends[k]))"
    fields = f"'precedence', {precedence}, 'end', span.end, 'kind', {quoted(recognizer.kind)}"
    scored = f"transform({offsets}, span -> named_struct('start', span.start, {fields}, 'score', {_score(recognizer)}))"
    spans = let(
        "ends",
        running_sums(segment_lengths),
        let("wide", "encode(text, 'UTF-32')", scored),
    )

    empty_spans = f"CAST(array() AS {_SPANS_TYPE})"
    valid_indices = f"array_compact(transform(matches, (found, k) -> IF({recognizer.valid}, k, NULL)))"
    spans = let(
        "confirmed", valid_indices, f"IF(size(confirmed) = 0, {empty_spans}, {spans})"
    )
    return f"IF({recognizer.cue}, {let('matches', f'regexp_extract_all(text, {pattern}, 0)', spans)}, {empty_spans})"


def _with_spans(
    docs: DataFrame, recognizers: Sequence[Recognizer], min_score: float
) -> DataFrame:
    df = evaluate_once(
        pack_columns(docs, text="coalesce(text, '')"), has_digit="text RLIKE '[0-9]'"
    )
    all_spans = f"sort_array(concat({', '.join(_match_spans_expr(recognizer, i) for i, recognizer in enumerate(recognizers))}))"
    output_struct = (
        "named_struct('kind', s.kind, 'start', s.start, 'end', s.end, 'score', s.score)"
    )
    return evaluate_once(
        df,
        spans=f"transform(filter({all_spans}, s -> s.score >= {min_score}D), s -> {output_struct})",
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of every valid match that reaches ``min_score``.

    Offsets are zero-based code point indices, and ends are exclusive. Spans are sorted by start, then by recognizer
    order, and spans of different kinds may overlap. Matches that fail validation are dropped without retrying their
    substrings. Each row is scanned in full and independently, without a shuffle; null and empty texts have no spans.
    """
    return unpack_columns(_with_spans(docs, recognizers, min_score), "spans")


def _redacted_text_expr() -> str:
    """Return SQL that replaces each group of overlapping ``spans`` in ``text`` with one placeholder.

    With starts and ends sorted independently, span ``i`` starts a group if and only if ``i`` spans end before it.
    """

    def substring_expr(start: str, end: str) -> str:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return f"decode(concat(X'0000FEFF', {_utf32_substring(start, end)}), 'UTF-32')"

    gap_and_placeholder = (
        f"concat({substring_expr('ends[i]', 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments = f"transform(spans, (span, i) -> IF(ends[i] <= span.start, {gap_and_placeholder}, ''))"
    redacted = f"concat_ws('', {segments}, {substring_expr('element_at(ends, -1)', 'int(length(wide) / 4)')})"
    return let(
        "ends",
        "array_prepend(sort_array(spans.end), 0)",
        let("wide", "encode(text, 'UTF-32')", redacted),
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` in each ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Adds ``redacted_spans``, the number of spans redacted. Text
    with no spans is unchanged, whether null, empty or of any length. Rows are processed independently, without a
    shuffle.
    """
    df = _with_spans(docs, recognizers, min_score)
    return unpack_columns(
        df,
        text=f"IF(size(spans) = 0, carried.text, {_redacted_text_expr()})",
        redacted_spans="size(spans)",
    )
