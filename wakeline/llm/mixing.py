"""Mix sources to target weights by apportioning fixed-size token blocks among them.

All tables are distributed, including the per-source table, so sources can have high cardinality (e.g. web domains).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from wakeline.llm.ordering import with_global_index, with_prefix_sum_by_hash
from wakeline.llm.text import has_word, index_range, let, word_count
from wakeline.sources.scratch import materialize, materialize_with_metric

# Null-safe join key: structs compare equal even when their fields are null.
_SOURCE_KEY = "named_struct('source', source)"


@dataclass(frozen=True)
class MixConfig:
    """Mixing options. The target size is ``scale`` times the corpus, with at most ``max_epochs`` passes per source."""

    scale: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 64
    shard_blocks: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The scale can't be negative, and epochs, blocks and shards need a size of at least 1"
            )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_global_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight_literals = ", ".join(f"{float(weight)}D" for weight in weights)
    return sources.selectExpr(
        "source", f"array({weight_literals})[int(rank % {len(weights)})] AS weight"
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` token count proportional to ``weight``, redistributing any excess over a source's epoch cap."""
    token_cap = f"double({config.max_epochs} * source_size)"
    tokens_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND {token_cap} <= weight * {tokens_per_weight!r}D"
        terms = (
            "source_size",
            f"IF({is_capped}, {token_cap}, 0D)",
            f"IF({is_capped}, 0D, weight)",
        )
        corpus_tokens, capped_tokens, uncapped_weight = sources.selectExpr(
            *(f"coalesce(sum({term}), 0)" for term in terms)
        ).first()
        next_tokens_per_weight = (
            (config.scale * corpus_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return with_columns(
                sources, target=f"least({token_cap}, weight * {tokens_per_weight!r}D)"
            )
        tokens_per_weight = next_tokens_per_weight


def apportion(sources: DataFrame, total_blocks: int) -> DataFrame:
    """Allocate ``blocks`` to each ``source`` by the highest Sainte-Laguë quotients, ``target / (2k + 1)``.

    With ``n`` sources, the final divisor lies between those for exact shares of ``total_blocks - n`` and
    ``total_blocks + n``. Every quotient above that range gets a block, so only the few per source within it are
    ranked. Ties are broken by ascending source.
    """
    num_sources, total_target = sources.selectExpr("count(*)", "sum(target)").first()
    if not total_blocks or not total_target:
        return with_columns(sources, blocks="0L")

    def rounded_share_expr(num_blocks: int) -> str:
        return f"floor(target / {float(total_target)!r}D * {max(num_blocks, 0)} + 0.5D)"

    bounds = with_columns(
        sources,
        _sure=rounded_share_expr(total_blocks - num_sources),
        _most=rounded_share_expr(total_blocks + num_sources),
        _key="struct(source)",
    )
    remaining_blocks = total_blocks - bounds.selectExpr("sum(_sure)").first()[0]
    candidates = bounds.filter("_most > _sure").selectExpr(
        "_key", "target", "explode(sequence(_sure, _most - 1)) AS k"
    )
    candidates = candidates.selectExpr("_key", "target / (2 * k + 1) AS quotient")
    candidates = with_global_index(
        candidates, [F.desc("quotient"), F.asc_nulls_last("_key.source")], "rank"
    )
    extra_blocks = (
        candidates.filter(f"rank < {remaining_blocks}")
        .groupBy("_key")
        .agg(*named(_won="count(*)"))
    )
    allocated = with_columns(
        bounds.join(extra_blocks, "_key", "left"), blocks="_sure + coalesce(_won, 0)"
    )
    return allocated.drop("_key", "_sure", "_most", "_won")


@dataclass(frozen=True)
class MixPlan:
    """The ``source_size``, ``weight``, ``target`` and ``blocks`` of each ``source``, and the number of shards.

    Shards are equal-width ranges of the reciprocal quotients. Each source therefore has an integer block quota per
    shard, and any prefix of the shards is itself a Sainte-Laguë apportionment.

    ``measured`` holds each document's id, source and size. ``size`` is the SQL expression used to compute that size,
    and ``has_tokens`` is a cheaper predicate equivalent to ``size > 0``.
    """

    sources: DataFrame
    size_bytes: int
    shards: int
    recipe: MixConfig
    measured: DataFrame
    size: str
    has_tokens: str

    def first_block(self, shard: str) -> str:
        """Return a SQL expression for the number of a source's ``blocks`` in the shards before ``shard``."""
        return f"((2 * CAST(blocks AS DECIMAL(19)) * ({shard}) + {self.shards}) DIV {2 * self.shards})"

    def shard_of(self, block: str) -> str:
        """Return a SQL expression for the shard that contains the given block of a source."""
        return f"(((2 * CAST({block} AS DECIMAL(19)) + 1) * {self.shards} - 1) DIV (2 * blocks))"

    def quotas(self) -> DataFrame:
        """Return the block ``quota`` for each ``source`` and ``shard``."""
        shards = self.sources.selectExpr(
            "source", "blocks", f"explode(sequence(0L, {self.shards - 1}L)) AS shard"
        )
        quota = f"{self.first_block('shard + 1')} - {self.first_block('shard')}"
        return shards.select("source", "shard", *named(quota=quota))

    def selection(self) -> DataFrame:
        """Apply :func:`select_blocks` to the materialized document sizes, without rereading the text."""
        return _select(self.measured, self, "size")


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig, size_expr: str | None = None
) -> MixPlan:
    """Compute source sizes and apportion the mix's blocks among the sources.

    ``weights`` has one ``weight`` per ``source``; sources without a positive weight get no blocks. Null is treated as
    a regular source. ``size_expr`` computes a document's token count and defaults to its word count; null and negative
    sizes count as 0.
    """
    has_tokens = has_word("text") if size_expr is None else f"bigint({size_expr}) > 0"
    size_expr = (
        word_count("text")
        if size_expr is None
        else f"greatest(bigint({size_expr}), 0L)"
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", *named(size=size_expr)), "sizes"
    )
    source_sizes = doc_sizes.groupBy(*named(key=_SOURCE_KEY)).agg(
        *named(source_size="sum(size)")
    )
    weighted = source_sizes.join(
        weights.select(*named(key=_SOURCE_KEY), "weight"), "key", "left"
    )
    sources = weighted.selectExpr(
        "key.source", "source_size", "greatest(nanvl(double(weight), 0D), 0D) AS weight"
    )
    sources = compute_source_targets(materialize(sources, "sources"), config)
    total_blocks = round(
        sources.selectExpr("coalesce(sum(target), 0D)").first()[0] / config.block_tokens
    )
    row_bytes = "96 + 2 * coalesce(octet_length(string(source)), 0)"
    sources, size_bytes = materialize_with_metric(
        apportion(sources, total_blocks), "apportioned", f"sum({row_bytes})"
    )
    return MixPlan(
        sources,
        size_bytes,
        max(1, -(-total_blocks // config.shard_blocks)),
        config,
        doc_sizes,
        size_expr,
        has_tokens,
    )


def _quota_spans(plan: MixPlan) -> str:
    """Return a SQL expression for the spans of a document that overlap its source's shard quotas.

    The document starts at token offset ``position`` in each epoch.
    """
    block_tokens = plan.recipe.block_tokens
    start = f"greatest(at, {plan.first_block('shard')} * {block_tokens})"
    end = f"least(till, {plan.first_block('shard + 1')} * {block_tokens})"
    span = f"named_struct('epoch', epoch, 'shard', shard, 'start', {start} - at, 'length', {end} - {start})"
    shards = f"sequence({plan.shard_of(f'at DIV {block_tokens}')}, {plan.shard_of(f'(till - 1) DIV {block_tokens}')})"
    spans = f"IF(at < till, filter(transform({shards}, shard -> {span}), span -> span.length > 0), array())"
    spans = let(
        "at",
        "epoch * source_size + position",
        let("till", f"least(at + size, blocks * {block_tokens})", spans),
    )
    return f"flatten(transform(sequence(0, {plan.recipe.max_epochs - 1}), epoch -> {spans}))"


def _with_sampling_hash(
    docs: DataFrame, plan: MixPlan, **extra_columns: str
) -> DataFrame:
    return pack_columns(
        docs,
        key=_SOURCE_KEY,
        draw=f"xxhash64({plan.recipe.seed}, doc_id)",
        **extra_columns,
    )


def _with_token_positions(docs: DataFrame, plan: MixPlan, size_expr: str) -> DataFrame:
    """Add each document's token offset within its source as ``position``, and join the source's allocation."""
    df = with_prefix_sum_by_hash(
        _with_sampling_hash(docs, plan, size=size_expr),
        "key",
        "draw",
        "size",
        "position",
        ties=["size"],
    )
    sources = plan.sources.select(
        *named(key=_SOURCE_KEY), "source_size", "target", "blocks"
    )
    return df.join(broadcast_if_small(sources, plan.size_bytes), "key")


def _select(docs: DataFrame, plan: MixPlan, size_expr: str) -> DataFrame:
    df = evaluate_once(
        _with_token_positions(docs, plan, size_expr), spans=_quota_spans(plan)
    )
    df = with_columns(
        df, taken="aggregate(spans, 0L, (total, span) -> total + span.length)"
    )
    return unpack_columns(df, "size", "source_size", "target", "taken", "spans")


def select_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Fill the planned quotas and annotate each document with its selected token spans.

    A source's documents are ordered by a seeded hash of ``doc_id``, concatenated once per epoch, and split into
    blocks; shards consume their quotas in order. The result is deterministic regardless of partitioning.

    Adds ``size``, ``source_size``, ``target``, ``spans`` (the ``epoch``, ``shard``, ``start`` and ``length`` of each
    selected token range) and ``taken``, their total length. Nothing is selected from null or empty text. Rows with a
    duplicate or null id are treated as separate, adjacent documents in ascending size order. Empty input returns an
    empty DataFrame.
    """
    return _select(docs, plan, plan.size)


def mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as whole, unchanged rows, each repeated as many times as :func:`select_blocks` selects it.

    A source's last block ends inside at most one document, which is included if at least half of it is selected.
    Documents before this cutoff in hash order get one more copy than those after it. Documents only need to be joined
    with one cutoff per source, which avoids shuffling their text.
    """
    token_budget = f"least(blocks * {plan.recipe.block_tokens}, source_size * {plan.recipe.max_epochs})"
    positions = _with_token_positions(plan.measured, plan, "size").filter(
        "source_size > 0"
    )
    positions = with_columns(
        positions,
        epochs=f"{token_budget} DIV source_size",
        rest=f"{token_budget} % source_size",
    )
    by_source = positions.groupBy("key", "epochs", "rest")
    cutoff_expr = (
        "max(IF(position <= rest, struct(draw, -position AS negated_start), NULL))"
    )
    cutoffs = broadcast_if_small(
        materialize(by_source.agg(*named(edge=cutoff_expr)), "edges"), plan.size_bytes
    )

    df = (
        _with_sampling_hash(docs, plan, has_tokens=plan.has_tokens)
        .filter("has_tokens")
        .join(cutoffs, "key")
    )
    non_cutoff_copies = df.filter("draw != edge.draw").selectExpr(
        "carried", "epochs + int(draw < edge.draw) AS copies"
    )
    cutoff_docs = _with_sampling_hash(
        unpack_columns(df.filter("draw = edge.draw")), plan, size=plan.size
    ).join(cutoffs, "key")
    end = "sum(size) OVER (PARTITION BY key ORDER BY size ROWS UNBOUNDED PRECEDING) - edge.negated_start"
    cutoff_copies = cutoff_docs.selectExpr(
        "carried", f"epochs + int(2 * ({end}) - size <= 2 * rest) AS copies"
    )
    return unpack_columns(
        non_cutoff_copies.union(cutoff_copies).selectExpr(
            "carried", f"explode({index_range('int(copies)')})"
        )
    )
