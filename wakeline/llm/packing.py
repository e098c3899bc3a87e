"""Best-fit packing of documents into training sequences, planned on a histogram of their lengths.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024), and Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import named
from wakeline.llm.frames import pack_columns, unpack_columns
from wakeline.llm.ordering import with_prefix_sum_by_hash
from wakeline.llm.tokens import Vocabulary, tokenize
from wakeline.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


class Slots(NamedTuple):
    """Slots for equal-length pieces, starting at ``first_rank``: ``each`` adjacent slots per consecutive sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """A run of consecutive sequences with the same layout and therefore the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan best-fit-decreasing packing of ``histogram[length]`` pieces per length, batching identical sequences.

    Each length adds at most three runs of sequences, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths. Runtime and plan size therefore depend only on the capacity, not on the number of pieces.
    """
    plan: list[Slots] = []
    open_runs: list[_OpenSequences] = []
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} doesn't fit a sequence of {capacity}"
            )
        num_placed = 0
        while remaining := count - num_placed:
            if (best_fit_index := bisect_left(open_runs, (length,))) < len(open_runs):
                run = open_runs.pop(best_fit_index)
            else:
                run = _OpenSequences(
                    capacity, num_sequences, -(-remaining // (capacity // length))
                )
                num_sequences += run.sequences
            pieces_per_sequence = min(run.room // length, remaining)
            num_filled = min(run.sequences, remaining // pieces_per_sequence)
            plan.append(
                Slots(
                    length,
                    num_placed,
                    run.first,
                    num_filled,
                    pieces_per_sequence,
                    capacity - run.room,
                )
            )
            num_placed += num_filled * pieces_per_sequence
            insort(
                open_runs,
                _OpenSequences(
                    run.room - pieces_per_sequence * length, run.first, num_filled
                ),
            )
            if num_filled < run.sequences:
                insort(
                    open_runs,
                    _OpenSequences(
                        run.room, run.first + num_filled, run.sequences - num_filled
                    ),
                )
    return plan


def place_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``doc_id``, ``piece`` and ``length`` up to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by a seeded hash, which
    also randomises the corpus order. Adjacent ranks, such as duplicates of a document, go to different sequences where
    the plan has several. The input is read three times, so it should be materialized.
    """
    df = pack_columns(pieces, length="bigint(length)")
    validated_length = f"IF(length BETWEEN 1 AND {capacity}, length, raise_error('Lengths must be from 1 to {capacity}'))"
    plan = plan_slots(
        dict(df.groupBy(F.expr(validated_length)).count().collect()), capacity
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T
    slots = pieces.sparkSession.createDataFrame(pa.table(list(columns), Slots._fields))

    hashed = df.selectExpr(
        "*", f"xxhash64({seed}, carried.doc_id, carried.piece) AS draw"
    )
    ranked = with_prefix_sum_by_hash(
        hashed, "length", "draw", "1", "rank", ties=[F.xxhash64("carried")]
    )
    candidate_slots = ranked.join(F.broadcast(slots), "length").selectExpr(
        "*", "rank - first_rank AS place"
    )
    return unpack_columns(
        candidate_slots.filter("place >= 0 AND place < sequences * each"),
        sequence_id="first_sequence + place % sequences",
        offset="first_offset + place DIV sequences * length",
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Run :func:`~wakeline.llm.tokens.tokenize` and assign each piece a ``sequence_id`` and ``offset``.

    Only documents longer than a sequence are split, and no tokens are dropped. Null or empty text produces a single
    end token. Duplicate rows and rows with a null id each get their own slots. Empty input produces no pieces.
    """
    return place_pieces(
        materialize(tokenize(docs, vocabulary, capacity), "pieces"), capacity, seed
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    grouped = placed_pieces.groupBy("sequence_id").agg(
        *named(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    ids = "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))"
    return grouped.select(
        "sequence_id", *named(ids=ids, doc_ids="parts.doc_id", offsets="parts.offset")
    )
