"""Window operations over sequences that are too long for one task.

The data is skewed: one placeholder id can account for a third of all reports, so no window here spans all of a key's
rows. Each sequence is split into blocks of bounded size, such as one vessel-day of at most 86,400 fixes. Operators run
within blocks first, then resolve block boundaries in a second window. There, a key's boundary rows, two per block,
share one partition, while interior rows stay partitioned by block. The input is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.functions.clock import DAY
from wakeline.sources.scratch import materialize

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class SequenceSpec:
    """Rows grouped by ``keys``, ordered by one non-null column and split into blocks by an integer ``position``."""

    keys: tuple[str, ...]
    order: str
    position: str
    block_size: int

    @classmethod
    def in_time(cls, *keys: str, order: str = "base_date_time") -> SequenceSpec:
        """Create a time-ordered sequence with one block per UTC day."""
        return cls(keys, order, f"unix_seconds({order})", DAY)

    def block(self, offset: int = 0) -> str:
        """Return SQL for the index of the block containing a row's position plus ``offset``."""
        position = f"({self.position} + {offset})"
        return f"(({position} - pmod({position}, {self.block_size})) DIV {self.block_size})"

    def over(self, frame: str = "", order: str | None = None) -> str:
        """Return a window clause partitioned by the keys and ``block``."""
        return f"OVER (PARTITION BY {', '.join((*self.keys, 'block'))} ORDER BY {order or self.order} {frame})"


def _with_block(df: DataFrame, sequence: SequenceSpec) -> DataFrame:
    """Add ``block`` unless it is already present, which preserves any existing partitioning on it."""
    return df if "block" in df.columns else with_columns(df, block=sequence.block())


def _regroup_boundary_rows(df: DataFrame, keep: str) -> DataFrame:
    """Move each block's first and last rows to their key's null block, and filter the other rows by ``keep``."""
    return with_columns(
        df.filter(f"_opens OR _closes OR ({keep})"),
        block="IF(_opens OR _closes, NULL, block)",
    )


def partition_by_block(df: DataFrame, sequence: SequenceSpec) -> DataFrame:
    """Add ``block`` and repartition by key and block, so that operators in one query share a scan and a shuffle.

    Spark only reuses an exchange when its consumers need the same rows and columns, so filter pushdown is blocked
    here. Every consumer reads every column, so pass only the columns that at least one of them needs.
    """
    partitioned = _with_block(df, sequence).repartition(*sequence.keys, "block")
    return evaluate_once(
        partitioned,
        **{name: name for name in partitioned.drop(*sequence.keys, "block").columns},
    )


def with_overlapping_blocks(
    df: DataFrame, sequence: SequenceSpec, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Add ``block``, replicating into each block the rows within ``behind`` before it and ``ahead`` after it.

    A window over a block then covers the full lookback and lookahead of its ``own`` rows, with a single shuffle.
    """
    blocks_expr = f"explode(sequence({sequence.block(-ahead)}, {sequence.block(behind)})) AS block"
    return df.selectExpr("*", blocks_expr).selectExpr(
        "*", f"block = {sequence.block()} AS own"
    )


def with_neighbours(
    df: DataFrame,
    sequence: SequenceSpec,
    columns: Iterable[str] = (),
    previous: bool = False,
    keep: str = "",
) -> DataFrame:
    """Add ``next_<column>``, and optionally ``prev_<column>``, from adjacent rows, however many blocks apart.

    The order column is always included. Only boundary rows are shuffled a second time, at the cost of reading the
    first shuffle twice. If few rows are needed, pass a ``keep`` predicate to avoid the second read.
    """
    order, window = sequence.order, sequence.over()
    directions = [
        ("next", "lead", "_closes"),
        *([("prev", "lag", "_opens")] if previous else []),
    ]
    specs = [
        (f"{prefix}_{c}", f"{func}({c})", flag)
        for prefix, func, flag in directions
        for c in (order, *columns)
    ]
    windowed = with_columns(
        _with_block(df, sequence),
        _opens=f"lag({order}) {window} IS NULL",
        _closes=f"lead({order}) {window} IS NULL",
        **{name: f"{expr} {window}" for name, expr, _ in specs},
    )

    # Break ties on _closes so that a block's last row always sorts after its first.
    boundary_window = sequence.over(order=f"{order}, _closes")
    boundary_exprs = {
        name: f"IF({flag}, {expr} {boundary_window}, {name})"
        for name, expr, flag in specs
    }
    if keep:
        result = with_columns(
            _regroup_boundary_rows(windowed, keep), **boundary_exprs
        ).filter(keep)
    else:
        result = with_columns(
            _regroup_boundary_rows(windowed, "false"), **boundary_exprs
        ).unionByName(windowed.filter("NOT (_opens OR _closes)"))
    return result.drop("block", "_opens", "_closes")


def running_total(
    df: DataFrame, sequence: SequenceSpec, name: str, amount: str = "1"
) -> DataFrame:
    """Add the cumulative sum of an integer ``amount`` over the sequence; by default, the 1-based row number.

    Rows are materialized with their within-block sums. One total per block is then shuffled to compute the offsets,
    which are joined back.
    """
    sum_exprs = {
        "_amount": amount,
        "_inside": f"sum({amount}) {sequence.over(CUMULATIVE_FRAME)}",
    }
    local_sums = materialize(
        with_columns(_with_block(df, sequence), **sum_exprs), "blocks"
    )
    keys = [*sequence.keys, "block"]
    offset_expr = f"sum(_total) OVER (PARTITION BY {', '.join(sequence.keys)} ORDER BY block) - _total"
    offsets = (
        local_sums.groupBy(*keys)
        .agg(*named(_total="sum(_amount)"))
        .select(*keys, *named(_before=offset_expr))
    )
    return local_sums.join(offsets, keys).select(
        *df.drop("block").columns, *named(**{name: "_before + _inside"})
    )


def find_runs(
    df: DataFrame,
    sequence: SequenceSpec,
    *,
    same: Iterable[str] = (),
    linked: str = "true",
    ends: Iterable[str] = (),
    steps: Mapping[str, str] | None = None,
    keep: str = "true",
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that match on the ``same`` columns and satisfy ``linked``.

    ``linked`` and ``steps`` are SQL expressions over the ``ends`` and order columns of the current row and the previous
    row (``prev_<column>``); ``linked`` may also reference steps by name. The output has the keys, ``same``,
    ``first_<column>`` and ``last_<column>``, each step summed over the run's links, the row count ``members``, and
    ``is_last``, which marks the final run of the sequence. Only runs that satisfy ``keep`` are returned.
    """
    order, window = sequence.order, sequence.over()
    same, ends, steps = list(same), [order, *ends], dict(steps or {})

    def merge_adjacent(
        runs: DataFrame, last_prefix: str, can_link: str, subtotals: Mapping[str, str]
    ) -> DataFrame:
        """Merge linked partial runs within each window partition.

        ``last_prefix`` is the column prefix of a partial run's last values; ``subtotals`` gives SQL for its sums.
        """
        flagged = with_columns(
            runs,
            _closes=f"lead({order}) {window} IS NULL",
            _alike=" AND ".join(
                [can_link, *(f"{c} <=> lag({c}) {window}" for c in same)]
            ),
            **{f"prev_{c}": f"lag({last_prefix}{c}) {window}" for c in ends},
        )
        flagged = with_columns(
            flagged, **{f"_own_{name}": subtotals[name] for name in steps}, **steps
        )
        flagged = with_columns(
            flagged,
            _linked=f"(prev_{order} IS NOT NULL AND _alike AND ({linked})) IS TRUE",
        )
        flagged = with_columns(
            flagged, _run=f"count_if(NOT _linked) {sequence.over(CUMULATIVE_FRAME)}"
        )
        return flagged.groupBy(*sequence.keys, "block", "_run", *same).agg(
            *named(
                _opens=f"max(prev_{order} IS NULL)",
                _closes="max(_closes)",
                members=f"sum({subtotals['members']})",
                **{f"first_{c}": f"min_by({c}, {order})" for c in ends},
                **{f"last_{c}": f"max_by({last_prefix}{c}, {order})" for c in ends},
                **{
                    name: f"sum(_own_{name} + IF(_linked, {name}, 0))" for name in steps
                },
            )
        )

    # Within a block, each row starts as its own run. Across blocks, only a block's first run can extend another.
    partial_runs = merge_adjacent(
        _with_block(df, sequence),
        "",
        "true",
        {"members": "1", **dict.fromkeys(steps, "0")},
    )
    regrouped = _regroup_boundary_rows(partial_runs, keep).withColumnsRenamed(
        {f"first_{c}": c for c in ends}
    )
    merged = merge_adjacent(
        regrouped, "last_", "_opens", {name: name for name in ("members", *steps)}
    ).filter(keep)
    return with_columns(merged, is_last="_closes AND block IS NULL").drop(
        "block", "_run", "_opens", "_closes"
    )
