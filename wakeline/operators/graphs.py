"""PageRank and all-pairs shortest paths, implemented with joins.

``links`` are distinct directed edges from ``origin`` to ``target`` with a positive ``weight``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from wakeline.functions import named
from wakeline.operators.joins import LookupTable
from wakeline.sources.scratch import materialize, materialize_with_metric

DAMPING = 0.85
CHECKPOINT_INTERVAL = 10


def _materialize_links(links: DataFrame) -> DataFrame:
    typed_cols = named(
        origin="bigint(origin)", target="bigint(target)", weight="double(weight)"
    )
    return materialize(links.select(*typed_cols), "links")


def _node_weights(links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "stack(2, target, weight, 0D, origin, 0D, weight) AS (node, weight_in, weight_out)"
    )
    return endpoints.groupBy("node").agg(
        *named(weight_in="sum(weight_in)", weight_out="sum(weight_out)")
    )


def page_rank(links: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score``, ``weight_in`` and ``weight_out``.

    Dangling nodes distribute their score evenly across all nodes. This only scales the fixed point, so iterations
    skip it and need no global sum. Several iterations run in one query plan, and scores are normalized to sum to 1 at
    the end. Iteration stops when the total relative change in scores is below ``tolerance``.
    """
    links = _materialize_links(links)
    nodes = materialize(_node_weights(links), "nodes")
    out_links = links.withColumnRenamed("origin", "node").join(nodes, "node")
    shares = out_links.selectExpr(
        "node", "target", f"{DAMPING}D * weight / weight_out AS share"
    )
    # Zero-weight self-loops keep every node in the result and carry its previous score forward.
    transitions = LookupTable.measured(
        shares.union(nodes.selectExpr("node", "node AS target", "0D AS share")),
        ["node"],
    )
    score_aggs = named(
        score="1 + sum(score * share)", earlier="max(IF(is_own, score, NULL))"
    )

    scores = nodes.selectExpr("node", f"{1 / (1 - DAMPING)}D AS score")
    delta = math.inf
    while delta >= tolerance:
        for _ in range(CHECKPOINT_INTERVAL):
            contribs = transitions.join(scores, "inner").selectExpr(
                "target", "score", "share", "node = target AS is_own"
            )
            scores = contribs.groupBy(*named(node="target")).agg(*score_aggs)
        scores, delta = materialize_with_metric(
            scores, "scores", "sum(abs(score - earlier)) / sum(score)"
        )
    total = scores.selectExpr("coalesce(sum(score), 1D)").first()[0]
    return scores.selectExpr("node", f"score / {total!r}D AS score").join(nodes, "node")


def shortest_routes(links: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, fewest ``hops`` at that cost and ``direct`` cost for each reachable node pair.

    Each iteration doubles the hop count up to which routes are final: a longer optimal route is an optimal route of
    exactly that many hops followed by another optimal route. The number of iterations is therefore logarithmic.
    """
    links = _materialize_links(links)
    routes = links.filter("origin != target").selectExpr(
        "origin", "target", "weight AS cost", "1 AS hops"
    )
    hops, extendable = 1, True
    while extendable:
        suffixes = routes.toDF("target", "beyond", "more_cost", "more_hops")
        extended = (
            routes.filter(f"hops = {hops}")
            .join(suffixes, "target")
            .filter("beyond != origin")
        )
        extended = extended.selectExpr(
            "origin", "beyond", "cost + more_cost", "hops + more_hops"
        )
        shortest = (
            routes.union(extended)
            .groupBy("origin", "target")
            .agg(*named(best="min(struct(cost, hops))"))
        )
        hops *= 2
        routes, extendable = materialize_with_metric(
            shortest.select("origin", "target", "best.*"),
            "routes",
            f"count_if(hops = {hops})",
        )
    return routes.join(
        links.withColumnRenamed("weight", "direct"), ["origin", "target"], "left"
    )
