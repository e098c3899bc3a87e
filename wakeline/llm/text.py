"""SQL expression builders for words, lines and arrays. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Iterable

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$' '{")
        + "'"
    )


def any_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a SQL regex literal that matches any of the given lowercase patterns on word boundaries."""
    return quoted(rf"\b(?:{'|'.join(phrases)})\b")


def words(text: str) -> str:
    """Split text into an array of words."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD}', 0)"


def word_count(text: str) -> str:
    """Count the words in a text."""
    return f"bigint(size({words(text)}))"


def has_word(text: str) -> str:
    """Check whether text contains a non-whitespace character."""
    return rf"(btrim(coalesce({text}, ''), ' \t\n\u000B\u000C\r') != '')"


def lines(text: str) -> str:
    """Split text on line feeds. The result always has at least one line."""
    return rf"split(coalesce({text}, ''), '\n', -1)"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def digest(text: str) -> str:
    """Compute the SHA-256 digest of a text, truncated to 16 bytes."""
    return f"unhex(left(sha2(coalesce({text}, ''), 256), 32))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def index_range(count: str) -> str:
    """Build an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def _short_running_sums(values: str, initial: str) -> str:
    return f"aggregate({values}, array({initial}), (sums, n) -> concat(sums, array(element_at(sums, -1) + n)))"


def running_sums(values: str) -> str:
    """Compute the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the input is processed in chunks of about sqrt(n) elements.
    """
    chunks = f"transform({index_range('int(ceil(size(_all) / _step))')}, _i -> slice(_all, _i * _step + 1, _step))"
    offsets = _short_running_sums(
        "transform(_pieces, _piece -> aggregate(_piece, 0, (a, b) -> a + b))", "0"
    )
    chunk_sums = f"slice({_short_running_sums('_piece', '_before[_i]')}, 2, _step)"
    sums = let(
        "_pieces",
        chunks,
        let(
            "_before",
            offsets,
            f"flatten(transform(_pieces, (_piece, _i) -> {chunk_sums}))",
        ),
    )
    return let("_all", values, let("_step", "int(sqrt(size(_all))) + 1", sums))
