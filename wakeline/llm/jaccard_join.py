"""Exact Jaccard similarity self-join of documents over word n-grams (shingles), using prefix trees.

No stage introduces false negatives:

1. Deduplicate identical texts.
2. Prefilter the texts, dropping those that share too few of their smallest hashes with any other text.
3. Count the remaining shingles and sort each set in one global order, rarest first. Similar sets must then share a
   shingle in their prefixes, while boilerplate sorts too late to generate candidate pairs.
4. Assign each set to a few groups based on its prefix shingles. Split the groups into blocks of bounded size and join
   pairs of blocks with :func:`~wakeline.llm.prefix_tree.find_similar_sets`.

All joins are between materialized tables, so adaptive query execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.llm.batches import slice_text_batches
from wakeline.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from wakeline.llm.prefix_tree import OrderedSets, find_similar_sets
from wakeline.llm.shingles import to_list_array, shingle_sets
from wakeline.llm.text import digest
from wakeline.operators.components import contracted_components, merge_roots
from wakeline.operators.groups import map_groups
from wakeline.sources.scratch import Workspace, materialize, materialize_with_metric

# Upper bounds on the average number of sets and shingles per block.
BLOCK_SETS = 128
BLOCK_SHINGLES = 1 << 18

_SCREEN_MARGIN_PERCENT = 8
_FREQUENCY_BITS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings: ``width`` words per shingle and an inclusive Jaccard threshold of ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    @property
    def margin(self) -> int:
        """Extra percentage of a set that the prefilter samples, beyond what a similar set may be missing."""
        return min(_SCREEN_MARGIN_PERCENT, self.percent)

    def sample(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's smallest hashes: as many as a similar set may be missing, plus the margin."""
        size = len(shingles)
        return shingles[
            : size * (100 - self.percent) // 100 + (size * self.margin + 99) // 100
        ]


def _share(count: str, percent: int) -> str:
    """Return SQL for a percentage of ``count``, rounded up."""
    return f"(({count}) * {percent} + 99) DIV 100"


def _with_shingles(
    rows: DataFrame,
    width: int,
    sampler: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Replace ``text`` with its total ``n_shingles`` and the ``shingles`` selected by ``sampler``."""
    passthrough_schema = rows.drop("text").schema

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            yield with_counts.append_column(
                "shingles", to_list_array([sampler(shingles) for shingles in sets])
            )

    return rows.mapInArrow(
        shingle_batches,
        f"{passthrough_schema.toNullable().toDDL()}, n_shingles BIGINT, shingles ARRAY<BIGINT>",
    )


def _find_candidates(samples: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``digest`` and minimum ``doc_id`` of each text that may be similar to a different text.

    Given two similar sets, consider the one whose sample ends at the smaller hash. At least a margin's worth of its
    sampled hashes occur in the other set, and therefore also in the other set's sample.
    """
    keyed_samples = with_columns(
        samples.filter("n_shingles > 0"), owner="xxhash64(digest)"
    )
    by_shingle = keyed_samples.selectExpr(
        "owner", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    unshared = by_shingle.agg(*named(owner="min(owner)", last="max(owner)")).filter(
        "owner = last"
    )
    unshared = unshared.groupBy("owner").agg(*named(private="count(*)"))
    distinct_texts = keyed_samples.groupBy("owner", "digest", "n_shingles").agg(
        *named(doc_id="min(doc_id)", sampled="max(size(shingles))")
    )
    min_overlap = _share(_share("n_shingles", similarity.percent), similarity.margin)
    candidates = distinct_texts.join(unshared, "owner", "left").filter(
        f"sampled - coalesce(private, 0) >= {min_overlap}"
    )
    return candidates.select("digest", "doc_id")


def _build_ordered_sets(
    sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return each ``node`` with its shared shingles as sorted ``elements`` and the ``groups`` of its prefix shingles.

    An element packs a shingle's log frequency into the high bits and its hash into the low bits. A shingle's group key
    is the smallest node containing it, so two near duplicates are compared once rather than once per shared shingle.
    """
    postings = sets.selectExpr("node", "explode(shingles) AS shingle")
    shingle_counts = (
        postings.groupBy("shingle")
        .agg(*named(holders="count(*)", anchor="min(node)"))
        .filter("holders > 1")
    )
    shared_shingles = workspace.store(
        shingle_counts.selectExpr(
            "shingle", "ceil(log2(holders)) AS frequency", "anchor"
        ),
        "shared",
    )
    element = f"shiftleft(frequency, {63 - _FREQUENCY_BITS}) | shiftrightunsigned(shingle, {_FREQUENCY_BITS + 1})"
    encoded = postings.join(shared_shingles, "shingle").selectExpr(
        "node", f"{element} AS element", "anchor"
    )
    # Repartition first: map-side aggregation with collect_list would not reduce the shuffle size.
    collected = (
        encoded.repartition("node")
        .groupBy("node")
        .agg(*named(items="collect_list(struct(element, anchor))"))
    )
    ordered_sets = evaluate_once(collected, items="sort_array(items)").join(
        sets.select("node", "n_shingles"), "node"
    )
    prefix_length = f"int(size(items) - {_share('n_shingles', percent)} + 1)"
    groups = f"array_distinct(slice(items.anchor, 1, {prefix_length}))"
    return ordered_sets.filter(f"{prefix_length} > 0").select(
        "node", "n_shingles", *named(elements="items.element", groups=groups)
    )


def _find_edges_in_cells(
    table: pa.Table, cells: np.ndarray, percent: int, spanning: bool
) -> pa.Table:
    """Join each cell's probe side to its build side, or self-join the build side if the cell is ``reflexive``."""
    nodes, sizes, is_probe, is_self_join = (
        table[name].to_numpy() for name in ("node", "n_shingles", "probe", "reflexive")
    )
    elements = table["elements"].to_numpy()
    cell_edges = [np.empty((2, 0), np.int64)]
    for rows in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(cells)) + 1):
        build_rows = rows[~is_probe[rows]]
        probe_rows = build_rows if is_self_join[rows[0]] else rows[is_probe[rows]]
        if not len(build_rows) or not len(probe_rows):
            continue
        sides = (
            OrderedSets(list(elements[side]), sizes[side])
            for side in (build_rows, probe_rows)
        )
        adjacency = np.zeros((len(rows), len(rows)), bool)
        for index, matches in find_similar_sets(*sides, percent):
            adjacency[build_rows[index] - rows[0], probe_rows[matches] - rows[0]] = True
        left, right = adjacency.nonzero()
        if spanning:
            left = merge_roots(np.arange(len(rows)), left, right)
            right = np.arange(len(rows))
        cell_edges.append(np.sort(nodes[rows][np.stack([left, right])], axis=0))
    edges = np.unique(np.concatenate(cell_edges, axis=1), axis=1)
    a, b = edges[:, edges[0] != edges[1]]
    return pa.table({"a": a, "b": b})


def _join_cells(
    members: DataFrame, cells: str, percent: int, spanning: bool
) -> DataFrame:
    """Return the edges ``a < b`` in all cells. ``cells`` is SQL listing each member's block pairs within its group."""
    rows = members.selectExpr(
        "anchor",
        "node",
        "n_shingles",
        "elements",
        "block",
        f"inline({cells}) AS (low, high)",
    )
    rows = with_columns(rows, probe="block != low", reflexive="low = high").drop(
        "block"
    )
    join_fn = partial(_find_edges_in_cells, percent=percent, spanning=spanning)
    return map_groups(
        rows, ["anchor", "low", "high"], ["node"], join_fn, "a BIGINT, b BIGINT"
    )


def _assign_blocks(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Hash-partition each group of two or more members into blocks, with ``settled`` members in the last blocks."""

    def block_count_expr(condition: str) -> str:
        weight = f"least(greatest(n_elements, {BLOCK_SHINGLES // BLOCK_SETS}), {BLOCK_SHINGLES})"
        return f"ceil(sum(IF({condition}, {weight}, 0)) / {BLOCK_SHINGLES})"

    groups = members.groupBy("anchor").agg(
        *named(
            members="count(*)",
            open_blocks=block_count_expr("NOT settled"),
            settled_blocks=block_count_expr("settled"),
            pivot="max(struct(typicality, node)).node",
        )
    )
    block = "IF(settled, open_blocks + pmod(xxhash64(node), settled_blocks), pmod(xxhash64(node), open_blocks))"
    assignments = with_columns(
        members.join(workspace.store(groups.filter("members > 1"), "groups"), "anchor"),
        block=block,
    )
    return workspace.store(assignments, "blocks")


def _with_sets(places: DataFrame, ordered_sets: DataFrame) -> DataFrame:
    """Join sets to their block assignments, broadcasting the latter if small to avoid shuffling the far larger sets."""
    return ordered_sets.join(broadcast_if_small(places, 128 * places.count()), "node")


def _find_edges(
    ordered_sets: DataFrame, percent: int, spanning: bool, workspace: Workspace
) -> DataFrame:
    """Return all edges ``a < b`` or, if ``spanning``, only enough to preserve the connected components.

    In spanning mode, each multi-block group is first probed with its most typical set, the pivot. Members that match
    the pivot are marked ``settled``: they are already connected and need not be compared with each other. This avoids
    quadratic cost on large clusters of near duplicates.
    """
    typicality = f"aggregate(elements, 0L, (sum, e) -> sum + shiftright(e, {63 - _FREQUENCY_BITS})) / n_shingles"
    members = evaluate_once(
        ordered_sets, n_elements="size(elements)", typicality=typicality
    )
    members = members.selectExpr(
        "explode(groups) AS anchor",
        "node",
        "n_elements",
        "typicality",
        "false AS settled",
    )
    assignments = _assign_blocks(members, workspace)
    pivot_edges = None
    large_groups = assignments.filter("open_blocks > 1")
    if spanning and not large_groups.isEmpty():
        large_groups = _with_sets(
            with_columns(large_groups, block="IF(node = pivot, open_blocks, block)"),
            ordered_sets,
        )
        cells = "transform(IF(node = pivot, sequence(0, open_blocks - 1), array(block)), b -> struct(b, open_blocks))"
        pivot_edges = workspace.store(
            _join_cells(large_groups, cells, percent, spanning=False).distinct(),
            "pivots",
        )
        pivot_pairs = with_columns(
            assignments, a="least(node, pivot)", b="greatest(node, pivot)"
        )
        pivot_pairs = pivot_pairs.join(
            with_columns(pivot_edges, linked="true"), ["a", "b"], "left"
        )
        flagged_members = with_columns(
            pivot_pairs, settled="linked IS NOT NULL"
        ).select(members.columns)
        assignments = _assign_blocks(
            workspace.store(flagged_members, "settled"), workspace
        )

    paired_blocks = "sequence(0, open_blocks - 1 + IF(settled, 0, settled_blocks))"
    cells = f"transform({paired_blocks}, other -> struct(least(block, other), greatest(block, other)))"
    edges = _join_cells(_with_sets(assignments, ordered_sets), cells, percent, spanning)
    return edges if pivot_edges is None else edges.unionByName(pivot_edges)


def _similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, spanning: bool, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``digest`` and ``n_shingles``; each candidate text's ``node``; and the edges."""
    texts = docs.selectExpr("doc_id", f"{digest('text')} AS digest", "text")
    with Workspace(docs.sparkSession, "screen") as prefilter_workspace:
        samples = prefilter_workspace.store(
            _with_shingles(texts, similarity.width, similarity.sample), "samples"
        )
        rows = workspace.store(samples.drop("shingles"), "rows")
        candidates = with_columns(
            _find_candidates(samples, similarity), node="monotonically_increasing_id()"
        )
        nodes, count = workspace.store_measured(candidates, "nodes")

    join_key = "named_struct('digest', digest, 'doc_id', doc_id) AS key"
    candidate_keys = broadcast_if_small(nodes.selectExpr(join_key, "node"), 128 * count)
    candidate_texts = (
        texts.selectExpr(join_key, "text")
        .join(candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    sets = workspace.store(_with_shingles(candidate_texts, similarity.width), "sets")
    ordered_sets = workspace.store(
        _build_ordered_sets(sets, similarity.percent, workspace), "ordered"
    )
    return (
        rows,
        nodes,
        _find_edges(ordered_sets, similarity.percent, spanning, workspace),
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and cluster representative ``first`` (id and digest)."""
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        rows, nodes, edges = _similarity_join(docs, similarity, True, workspace)
        components = (
            contracted_components(edges, "a", "b")
            .join(nodes, "node")
            .select("digest", "component")
        )
        rows = with_columns(
            rows, own="struct(doc_id IS NULL AS anonymous, doc_id, digest)"
        )
        texts = (
            rows.filter("n_shingles > 0").groupBy("digest").agg(*named(copy="min(own)"))
        )
        texts = workspace.store(texts.join(components, "digest", "left"), "texts")
        connected = texts.filter("component IS NOT NULL")
        representatives = workspace.store(
            connected.groupBy("component").agg(*named(first="min(copy)")), "firsts"
        )
        singletons = texts.filter("component IS NULL").selectExpr(
            "digest", "copy AS first"
        )
        clusters = (
            connected.join(representatives, "component")
            .select("digest", "first")
            .unionByName(singletons)
        )
        clustered = with_columns(
            rows.join(clusters, "digest", "left"), first="coalesce(first, own)"
        )
        return materialize(clustered.drop("own"), "classes")


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Texts are compared in full regardless of length, and the threshold is inclusive. Null texts and texts without words
    match nothing. Each row is evaluated on its own text, even if its id is duplicated or null; ``component_id`` is null
    only if every id in the cluster is null. Empty input produces empty output.
    """
    return _assign_clusters(docs, similarity).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row with the minimum id from each :func:`near_duplicate_classes` cluster.

    Only the keys of rows to drop are joined to the documents, so no text is shuffled if those keys can be broadcast.
    """
    keys = _assign_clusters(docs, similarity).groupBy(
        *named(key="struct(doc_id, digest)")
    )
    keys = keys.agg(
        *named(
            rows="count(*)",
            stays="max(doc_id <=> first.doc_id AND digest = first.digest)",
        )
    )
    duplicate_keys, count = materialize_with_metric(
        keys.filter("NOT stays OR rows > 1").drop("rows"), "surplus"
    )
    rows = pack_columns(
        docs, key=f"named_struct('doc_id', doc_id, 'digest', {digest('text')})"
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys, 128 * count), "key", "left_anti"
    )
    if not (retained_keys := duplicate_keys.filter("stays")).isEmpty():
        representatives = rows.join(
            broadcast_if_small(retained_keys, 128 * count), "key", "left_semi"
        ).dropDuplicates(["key"])
        deduplicated = deduplicated.unionByName(representatives)
    return unpack_columns(deduplicated)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, as ``left_id <= right_id``, and each row's ``representative_id``.

    A text's representative is the minimum id with that text. Near duplicates all match each other, so the number of
    pairs can be quadratic in the cluster size; :func:`near_duplicate_classes` avoids this.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        rows, nodes, edges = _similarity_join(docs, similarity, False, workspace)
        pairs = workspace.store(edges.distinct(), "links")
        for endpoint in "ab":
            pairs = pairs.join(
                nodes.selectExpr(f"node AS {endpoint}", f"doc_id AS {endpoint}_id"),
                endpoint,
            )
        pairs = pairs.selectExpr(
            "least(a_id, b_id) AS left_id", "greatest(a_id, b_id) AS right_id"
        )
        min_ids = (
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(*named(lowest="min(doc_id)"))
        )
        members = rows.join(workspace.store(min_ids, "lowest"), "digest", "left")
        members = members.selectExpr(
            "doc_id", "coalesce(lowest, doc_id) AS representative_id"
        )
        return materialize(pairs, "pairs"), materialize(members, "members")
