"""Deduplicate runs of lines across a corpus, covering content-defined chunks and all long passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from wakeline.llm.text import index_range, let, lines, running_sums, words
from wakeline.sources.scratch import Workspace, materialize_with_metric

WINDOW_LINES = 2
MIN_CHUNK_LINES = 2
MIN_PASSAGE_WORDS = 51

# Null-safe join key: struct equality treats null fields as equal, so rows with a null id still match.
_DOCUMENT_KEY = "named_struct('id', doc_id, 'content', xxhash64(text))"


def _rolling_hashes(line_array: str, window: int) -> str:
    """Return SQL for a cyclic polynomial hash (buzhash) over the hashes of the ``window`` lines ending at each line."""

    def rotate_hash(lag: int) -> str:
        line_hash = f"coalesce(get(hashes, i - {lag}), 0L)"
        return f"(shiftleft({line_hash}, {lag}) | shiftrightunsigned({line_hash}, {64 - lag}))"

    rolling_hash = " ^ ".join(["own", *map(rotate_hash, range(1, window))])
    return let(
        "hashes",
        f"transform({line_array}, line -> xxhash64(line))",
        f"transform(hashes, (own, i) -> {rolling_hash})",
    )


def _span(start: str, end: str) -> str:
    """Return SQL for a struct representing the line range from ``start`` to ``end``, inclusive."""
    return f"named_struct('head', {start}, 'tail', {end})"


def _slice_by_span(array: str, span: str) -> str:
    return f"slice({array}, {span}.head + 1, {span}.tail - {span}.head + 1)"


def _chunk_spans(line_array: str, window: int, min_lines: int) -> str:
    if window < 1 or min_lines < 2:
        raise ValueError("The window needs at least one line, and a chunk at least two")
    is_local_min = " AND ".join(
        f"rolled[i] < least(rolled[i - {offset}], rolled[i + {offset}])"
        for offset in range(1, min_lines)
    )
    is_boundary = f"IF(i BETWEEN {min_lines - 1} AND size(rolled) - {min_lines + 1}, {is_local_min}, false)"
    boundaries = f"concat(array(-1), filter({index_range('size(rolled)')}, i -> {is_boundary}), array(size(rolled) - 1))"
    spans = f"transform({index_range('size(ends) - 1')}, c -> {_span('ends[c] + 1', 'ends[c + 1]')})"
    return let(
        "rolled", _rolling_hashes(line_array, window), let("ends", boundaries, spans)
    )


def line_chunks(
    text: str, window: int = WINDOW_LINES, min_lines: int = MIN_CHUNK_LINES
) -> str:
    """Return SQL that splits text into chunks of at least ``min_lines`` lines, averaging about twice that.

    A chunk ends where the rolling hash is a strict local minimum among lines less than ``min_lines`` away. Each
    boundary depends only on nearby lines, not on earlier boundaries, so an edit shifts only the boundaries next to it.
    """
    spans = _chunk_spans("all_lines", window, min_lines)
    return let(
        "all_lines",
        lines(text),
        f"transform({spans}, span -> {_slice_by_span('all_lines', 'span')})",
    )


def _passage_spans(word_counts: str) -> str:
    """Return SQL for the shortest passages starting and ending at each line, given per-line word counts.

    Every passage is covered by the spans it contains, and those spans do not depend on the surrounding lines.
    Comparing at most two spans per line is therefore enough to find every duplicate passage in full.
    """
    word_to_line = f"flatten(transform({word_counts}, (n, i) -> array_repeat(i, n)))"
    end_line = (
        f"IF(n > 0, get(line_of_word, totals[i] - n + {MIN_PASSAGE_WORDS - 1}), NULL)"
    )
    start_line = f"IF(n > 0, get(line_of_word, totals[i] - {MIN_PASSAGE_WORDS}), NULL)"
    forward_spans = f"transform({word_counts}, (n, i) -> {_span('i', end_line)})"
    backward_spans = f"transform({word_counts}, (n, i) -> {_span(start_line, 'i')})"
    backward_only = (
        f"filter({backward_spans}, span -> starting[span.head].tail != span.tail)"
    )
    spans = let(
        "starting",
        forward_spans,
        f"concat(filter(starting, span -> span.tail IS NOT NULL), {backward_only})",
    )
    return let(
        "totals", running_sums(word_counts), let("line_of_word", word_to_line, spans)
    )


def _hash_spans(texts: DataFrame, window: int, min_lines: int) -> DataFrame:
    """Return ``document``, ``span`` and ``hash`` for minimal passages and for chunks with multiple non-blank lines."""
    is_multiline = f"size(array_remove({_slice_by_span('counts', 'span')}, 0)) >= 2"
    chunks = f"filter({_chunk_spans('all_lines', window, min_lines)}, span -> {is_multiline})"
    hashed_span = f"named_struct('span', span, 'hash', xxhash64({_slice_by_span('line_hashes', 'span')}))"
    spans = f"transform(concat({chunks}, {_passage_spans('counts')}), span -> {hashed_span})"
    spans = let("line_hashes", "transform(all_lines, line -> xxhash64(line))", spans)
    spans = let("counts", f"transform(all_lines, line -> size({words('line')}))", spans)
    return texts.selectExpr(
        "document", f"inline({let('all_lines', lines('text'), spans)})"
    )


def _find_first_occurrences(
    texts: DataFrame, candidates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Group candidate spans by their exact bytes and return each group's ``first`` occurrence in the corpus."""
    spans_by_doc = candidates.groupBy("document").agg(*named(spans="collect_set(span)"))
    spans_by_doc, size_bytes = workspace.store_measured(
        spans_by_doc, "wanted", "sum(96 + 32 * size(spans))"
    )
    occurrences = with_columns(
        texts.join(broadcast_if_small(spans_by_doc, size_bytes), "document"),
        all_lines=lines("text"),
    )
    occurrences = occurrences.selectExpr(
        "document", "all_lines", "explode(spans) AS span"
    )
    occurrences = with_columns(
        occurrences,
        bytes=rf"binary(concat_ws('\n', {_slice_by_span('all_lines', 'span')}))",
    )
    return (
        occurrences.groupBy("bytes")
        .agg(*named(first="min(struct(document, span))"))
        .select("first")
    )


def _find_duplicate_spans(
    texts: DataFrame, hashed_spans: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``document`` and ``span`` of each span with an earlier, non-overlapping, byte-identical occurrence.

    The count over all spans uses only their hashes. Both aggregations combine map-side before the shuffle, so even a
    very frequent span shuffles just one row per task.
    """
    hashed_spans = workspace.store(hashed_spans, "hashed")
    duplicate_hashes = (
        hashed_spans.groupBy("hash").count().filter("count > 1").select("hash")
    )
    duplicate_hashes, count = workspace.store_measured(duplicate_hashes, "repeated")
    candidates = hashed_spans.join(
        broadcast_if_small(duplicate_hashes, 32 * count), "hash", "left_semi"
    )
    candidates = candidates.selectExpr(
        "document", "struct(span.head, span.tail, hash) AS span"
    )
    candidates = workspace.store(candidates, "suspects")
    same_doc_and_hash = "document = first.document AND span.hash = first.span.hash"
    overlaps_first = F.expr(
        f"{same_doc_and_hash} AND span.head >= first.span.head AND span.head <= first.span.tail"
    )
    return candidates.join(
        _find_first_occurrences(texts, candidates, workspace),
        overlaps_first,
        "left_anti",
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = WINDOW_LINES, min_lines: int = MIN_CHUNK_LINES
) -> DataFrame:
    """Deduplicate passages and :func:`line_chunks` chunks with multiple non-blank lines, keeping the first occurrence.

    A passage is a run of one or more whole lines with at least ``MIN_PASSAGE_WORDS`` words and no leading or trailing
    blank line. Duplicates must be byte-identical and non-overlapping. The first occurrence is the earliest one in the
    document with the lowest ``doc_id``, with nulls first and ties broken by text hash. All rows are retained: ``text``
    holds the remaining lines, and the counts ``removed_chunks`` (chunks with any line removed) and ``removed_lines``
    are added. Text with nothing to remove is unchanged, whether null, empty or of any length. Rows with the same id and
    text are treated as one document and get the same result.
    """
    chunks = line_chunks("text", window, min_lines)
    texts = docs.selectExpr(f"{_DOCUMENT_KEY} AS document", "text")
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        duplicate_spans = _find_duplicate_spans(
            texts, _hash_spans(texts, window, min_lines), workspace
        )
        removals = duplicate_spans.selectExpr(
            "document", "explode(sequence(span.head, span.tail)) AS line"
        )
        removals = removals.groupBy("document").agg(*named(removed="collect_set(line)"))
        removals, size_bytes = materialize_with_metric(
            removals, "removals", "sum(96 + 4 * size(removed))"
        )

    rows = pack_columns(docs, document=_DOCUMENT_KEY).join(
        broadcast_if_small(removals, size_bytes), "document", "left"
    )
    rows = with_columns(rows, text="carried.text")
    remaining_lines = f"transform(array_except({index_range('size(all_lines)')}, removed), i -> all_lines[i])"
    line_to_chunk = (
        f"flatten(transform({chunks}, (chunk, k) -> array_repeat(k, size(chunk))))"
    )
    affected_chunks = let(
        "chunk_of_line",
        line_to_chunk,
        "array_distinct(transform(removed, i -> chunk_of_line[i]))",
    )
    rows = evaluate_once(
        rows,
        remaining=rf"IF(removed IS NULL, NULL, concat_ws('\n', {let('all_lines', lines('text'), remaining_lines)}))",
        removed_chunks=f"IF(removed IS NULL, 0, size({affected_chunks}))",
    )
    return unpack_columns(
        rows,
        text="coalesce(remaining, text)",
        removed_chunks="removed_chunks",
        removed_lines="IF(removed IS NULL, 0, size(removed))",
    )
