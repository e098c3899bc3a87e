"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Over a segment of ``n`` components, two vectors are at least ``n * ((mean difference)**2 + (std difference)**2)``
apart in squared distance (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding",
2012). As ``2 * q.x = |q|**2 + |x|**2 - |q - x|**2``, a lower bound on distance gives an upper bound on the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.sources.scratch import materialize

# A task compares a block of queries with a block of candidates, each of about this many components.
BLOCK_COMPONENTS = 1 << 21
MIN_BLOCK_ROWS = 1024

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_GATHER_COMPONENTS = 1 << 17
# Relative tolerance, well above the rounding error of the bounds, so that a true result is never pruned.
_ROUNDING = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, materialized with its ``vec_id``.

    Rows are dropped if their id or vector is null, a component is null or not finite, or the vector's squared norm
    exceeds 63 bits. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    scaled_expr = f"transform(embedding, x -> {scale} * double(x))"
    scaled_df = evaluate_once(
        embeddings.select("vec_id", "embedding").filter("vec_id IS NOT NULL"),
        scaled=scaled_expr,
    )
    valid_df = scaled_df.filter(
        "aggregate(scaled, 0D, (sum, x) -> sum + pow(abs(x) + 1, 2)) < 9.2E18"
    )
    vectors = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "transform(scaled, x -> floor(x)) AS vector"
    )
    return materialize(
        vectors.groupBy("vec_id").agg(*named(vector="max(vector)")), "vectors"
    )


class _VectorBlock(NamedTuple):
    """Vectors sorted by ascending id, with their norms and their segment statistics from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    def part(self, start: int, end: int) -> _VectorBlock:
        rows = slice(start, end)
        return _VectorBlock(
            self.ids[rows],
            self.vectors[rows],
            self.norms[rows],
            [level[rows] for level in self.levels],
        )


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Compute the mean and standard deviation of each ``width``-component segment, scaled to preserve the norm.

    Distances between the output rows are lower bounds on the true distances, and their inner products are upper bounds.
    """
    segments = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % width)]).reshape(
        len(vectors), -1, width
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(width)


def _build_block(table: pa.Table, dimensions: int) -> _VectorBlock:
    table = table.sort_by("vec_id")
    vectors = np.zeros((table.num_rows, dimensions), np.int64)
    value_mask = (
        np.arange(dimensions)
        < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    vectors[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
    widths = [4**power for power in range(10, 1, -1) if 4**power <= dimensions] + [4, 2]
    levels = [segment_statistics(vectors, width) for width in widths]
    return _VectorBlock(
        table["vec_id"].to_numpy(), vectors, np.linalg.norm(vectors, axis=1), levels
    )


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given pairs. For many float pairs, a full matrix multiplication is faster."""
    if left.dtype.kind == "f" and 16 * len(rows) > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    products = np.empty(len(rows), left.dtype)
    batch_size = max(1, _GATHER_COMPONENTS // left.shape[1])
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        products[pairs] = np.einsum(
            "ij,ij->i", left[rows[pairs]], right[columns[pairs]]
        )
    return products


def _prune_pairs(
    queries: _VectorBlock, candidates: _VectorBlock, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound exceeds the query's score cutoff at every resolution."""
    rows, columns = np.nonzero(queries.ids[:, None] != candidates.ids)
    relaxed_cutoffs = cutoffs - _ROUNDING * queries.norms * candidates.norms.max()
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        keep_mask = (
            _inner_products(query_stats, candidate_stats, rows, columns)
            > relaxed_cutoffs[rows]
        )
        rows = rows[keep_mask]
        columns = columns[keep_mask]
    return rows, columns


def _local_top_k(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates. Candidates are scanned by ascending id, so ties keep the smaller id."""
    num_queries = len(queries.ids)
    scores = np.full((num_queries, k), _NO_SCORE)
    ids = np.zeros((num_queries, k), np.int64)
    query_indices = np.arange(num_queries).repeat(k)
    start = 0
    while start < len(candidates.ids):
        # Start with small tiles, because nothing can be pruned until a query has k scores.
        tile = candidates.part(start, start + min(max(start, 2 * k), _TILE_CANDIDATES))
        start += len(tile.ids)
        rows, columns = _prune_pairs(queries, tile, scores[:, -1])
        exact_scores = _inner_products(queries.vectors, tile.vectors, rows, columns)
        above_cutoff = exact_scores > scores[rows, -1]
        all_query_indices = np.concatenate([query_indices, rows[above_cutoff]])
        all_scores = np.concatenate([scores.ravel(), exact_scores[above_cutoff]])
        all_ids = np.concatenate([ids.ravel(), tile.ids[columns[above_cutoff]]])
        order = np.lexsort([all_ids, ~all_scores, all_query_indices])
        top_indices = order[
            all_query_indices[order].searchsorted(np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        scores = all_scores[top_indices]
        ids = all_ids[top_indices]
    matches = pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": ids.ravel(),
            "score": scores.ravel(),
        }
    )
    return matches.filter(scores.ravel() != _NO_SCORE)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` candidates with the highest inner product for each query, excluding the query's own id.

    Both inputs come from :func:`quantize`. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go
    to the smaller id, shorter vectors are zero-padded, and all candidates are returned if there are fewer than ``k``.
    Blocks are assigned by hashing the id, so duplicate vectors don't cause partition skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shape = "count(*)", "greatest(max(size(vector)), 1)"
    (query_count, query_dim), (cand_count, cand_dim) = (
        df.selectExpr(*shape).first() for df in (queries, candidates)
    )
    dimensions = max(query_dim, cand_dim)
    block_rows = max(1, BLOCK_COMPONENTS // dimensions)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = {
        "query_block": query_count // block_rows + 1,
        "candidate_block": max(
            cand_count // block_rows + 1, min(cores, cand_count // MIN_BLOCK_ROWS)
        ),
    }

    def partition_by_block(
        rows: DataFrame, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        keys = {
            hashed_col: f"int(pmod(xxhash64(vec_id), {num_blocks[hashed_col]}))",
            replicated_col: f"explode(sequence(0, {num_blocks[replicated_col] - 1}))",
        }
        num_pairs = num_blocks[hashed_col] * num_blocks[replicated_col]
        return rows.select("vec_id", "vector", *named(**keys)).repartition(
            min(4 * num_pairs, 64 * cores), *num_blocks
        )

    def search_blocks(query_table: pa.Table, cand_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not cand_table.num_rows:
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
            )
        query_block = _build_block(query_table, dimensions)
        cand_block = _build_block(cand_table, dimensions)
        starts = range(0, query_table.num_rows, _TILE_QUERIES)
        return pa.concat_tables(
            _local_top_k(query_block.part(i, i + _TILE_QUERIES), cand_block, k)
            for i in starts
        )

    query_groups = partition_by_block(
        queries, "query_block", "candidate_block"
    ).groupBy(*num_blocks)
    cand_groups = partition_by_block(
        candidates, "candidate_block", "query_block"
    ).groupBy(*num_blocks)
    hits = query_groups.cogroup(cand_groups).applyInArrow(
        search_blocks, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    hits = with_columns(
        hits,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return hits.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
