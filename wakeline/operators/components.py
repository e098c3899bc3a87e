"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions import named
from wakeline.operators.groups import map_groups
from wakeline.sources.scratch import materialize, materialize_with_metric

# Distributed contraction runs until no scope has more edges than this; tasks then finish in memory.
TASK_EDGES = 1_000_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges ``left``-``right``. ``roots`` holds each node's lowest connected index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _label_components_in_memory(edges: pa.Table, _: np.ndarray) -> pa.Table:
    scope = edges["scope"].to_numpy()
    num_edges = edges.num_rows
    endpoints = np.column_stack(
        [
            np.tile(scope, 2),
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        ]
    )
    nodes, index = np.unique(endpoints, axis=0, return_inverse=True)
    index = index.ravel()
    roots = merge_roots(np.arange(len(nodes)), index[:num_edges], index[num_edges:])
    return pa.table(
        {"scope": nodes[:, 0], "node": nodes[:, 1], "component": nodes[roots, 1]}
    )


def _max_scope_size(edges: DataFrame) -> int:
    return edges.groupBy("scope").count().selectExpr("max(count)").first()[0]


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent: the node with the lowest seeded hash among itself and its neighbours."""
    neighbours_expr = "stack(4, a, a, a, b, b, b, b, a) AS (node, other)"
    parent_expr = f"min_by(other, xxhash64({seed}, other))"
    return (
        edges.selectExpr("scope", neighbours_expr)
        .groupBy("scope", "node")
        .agg(*named(parent=parent_expr))
    )


def _local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, treating each batch of edges as a separate graph."""
    for edges in batches:
        endpoints = np.concatenate(
            [
                np.column_stack([edges["scope"], edges[f"{c}_rank"], edges[c]])
                for c in "ab"
            ]
        )
        nodes, index = np.unique(endpoints, axis=0, return_inverse=True)
        roots = merge_roots(np.arange(len(nodes)), *index.reshape(2, -1))
        scope, rank, node = nodes.T
        yield pa.record_batch(
            {"scope": scope, "node": node, "rank": rank[roots], "leader": node[roots]}
        )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Like :func:`_choose_parents`, but consider every node reachable within a batch, not just direct neighbours."""
    ranked = edges.select(
        "*", *named(a_rank=f"xxhash64({seed}, a)", b_rank=f"xxhash64({seed}, b)")
    )
    leaders = ranked.mapInArrow(
        _local_leaders, "scope BIGINT, node BIGINT, rank BIGINT, leader BIGINT"
    )
    return leaders.groupBy("scope", "node").agg(*named(parent="min_by(leader, rank)"))


def _contract(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Merge nodes that share a parent, dropping self-loops and duplicate edges."""
    for endpoint, other in ("ab", "ba"):
        renamed = parents.withColumnRenamed("node", endpoint)
        edges = edges.join(renamed, ["scope", endpoint]).selectExpr(
            "scope", f"parent AS {endpoint}", other
        )
    return (
        edges.filter("a != b")
        .selectExpr("scope", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propagate_labels(labels: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """Propagate labels back through the contraction steps, then label each component with its lowest node id."""
    # Both sides of these joins are materialized, so AQE can split the skewed partitions of a giant component.
    for parents in reversed(steps):
        inherited = parents.join(
            labels.withColumnRenamed("node", "parent"), ["scope", "parent"], "left"
        )
        labels = inherited.selectExpr(
            "scope", "node", "coalesce(component, parent) AS component"
        )
        labels = materialize(labels, "labels")
    min_nodes = materialize(
        labels.groupBy("scope", "component").agg(*named(lowest="min(node)")), "lowest"
    )
    return labels.join(min_nodes, ["scope", "component"]).selectExpr(
        "scope", "node", "lowest AS component"
    )


def connected_components(
    edges: DataFrame, a: str, b: str, scope: str = "0"
) -> DataFrame:
    """Return each ``node`` in ``edges``, with the lowest node id connected to it as its ``component``.

    ``a``, ``b`` and ``scope`` are integer SQL expressions; each ``scope`` is an independent graph. A contraction step
    shrinks even a long chain by a constant factor, so the number of steps is logarithmic (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    graph = edges.select(
        *named(scope=f"bigint({scope})", a=f"bigint({a})", b=f"bigint({b})")
    ).distinct()
    graph, num_edges = materialize_with_metric(graph, "edges")
    steps = []
    while num_edges > TASK_EDGES and _max_scope_size(graph) > TASK_EDGES:
        steps.append(materialize(_choose_parents(graph, len(steps)), "parents"))
        graph, num_edges = materialize_with_metric(_contract(graph, steps[-1]), "edges")

    labels = map_groups(
        graph,
        ["scope"],
        [],
        _label_components_in_memory,
        "scope BIGINT, node BIGINT, component BIGINT",
    )
    return _propagate_labels(labels, steps) if steps else labels


def contracted_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Like :func:`connected_components` for a single graph, but without shuffling all edges into one group.

    The graph is contracted until no edges remain. Union-find runs locally on each batch, only to speed up convergence.
    """
    graph, num_edges = materialize_with_metric(
        edges.select(*named(scope="0L", a=f"bigint({a})", b=f"bigint({b})")), "edges"
    )
    steps = []
    while num_edges or not steps:
        steps.append(materialize(_choose_leaders(graph, len(steps)), "parents"))
        graph, num_edges = materialize_with_metric(_contract(graph, steps[-1]), "edges")
    return _propagate_labels(
        steps[-1].withColumnRenamed("parent", "component"), steps[:-1]
    )
