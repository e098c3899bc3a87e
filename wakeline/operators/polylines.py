"""Vectorized Douglas-Peucker simplification of the polylines within a single task."""

from __future__ import annotations

import numpy as np

# Distances within this epsilon are treated as equal, so floating-point error doesn't affect which point is chosen.
TIE = 1e-12

# Splits usually halve a line. One still this long at this depth is splitting unevenly, one loop of the track at a time.
PEELED_POINTS = 512
PEELED_DEPTH = 32

_LEAF_POINTS = 64

Run = tuple[int, int]


def _distances(
    x: np.ndarray, y: np.ndarray, points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to the line segment between ``start`` and ``end``."""
    dx = x[end] - x[start]
    dy = y[end] - y[start]
    px = x[points] - x[start]
    py = y[points] - y[start]
    length_sq = dx * dx + dy * dy
    projection = ((px * dx + py * dy) / (length_sq + (length_sq == 0))).clip(0, 1)
    return np.hypot(px - projection * dx, py - projection * dy)


def _convex_hull(x: np.ndarray, y: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the indices of the convex hull vertices, using Andrew's monotone chain algorithm."""
    index_by_coord = dict(
        zip(zip(x[points].tolist(), y[points].tolist()), points.tolist())
    )
    sorted_coords = sorted(index_by_coord)
    vertices = set()
    for coords in (sorted_coords, sorted_coords[::-1]):
        chain: list[tuple[float, float]] = []
        for cx, cy in coords:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (cy - ay) > (by - ay) * (cx - ax):
                    break
                chain.pop()
            chain.append((cx, cy))
        vertices.update(chain)
    return np.array([index_by_coord[vertex] for vertex in vertices])


class _HullTree:
    """Finds a line's farthest point without a full scan, since the farthest point of a run is on its convex hull."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self._x, self._y = x, y
        self._hulls: dict[Run, np.ndarray] = {}

    def farthest(self, first: int, last: int) -> tuple[int, float]:
        """Return the index and distance of the farthest interior point, breaking ties by lowest index."""
        runs, threshold = self._cover(first + 1, last), None
        while True:
            candidates = [self._outline(run) for run in runs]
            points = np.concatenate(candidates)
            distances = _distances(self._x, self._y, points, first, last)
            threshold = distances.max() - TIE if threshold is None else threshold
            first_match = (distances >= threshold).argmax()
            point = int(points[first_match])
            start, end = next(run for run in runs if point < run[1])
            if end - start <= _LEAF_POINTS:
                return point, distances[first_match]
            runs = self._halves(start, end)

    @staticmethod
    def _halves(start: int, end: int) -> list[Run]:
        return [(start, (start + end) // 2), ((start + end) // 2, end)]

    @staticmethod
    def _cover(start: int, end: int) -> list[Run]:
        """Decompose a range into aligned power-of-two runs, which many ranges share, plus any unaligned ends."""
        runs = []
        while start < end:
            max_power_of_two = 1 << ((end - start).bit_length() - 1)
            size = max(
                min(start & -start, max_power_of_two),
                min(_LEAF_POINTS - start % _LEAF_POINTS, end - start),
            )
            runs.append((start, start + size))
            start += size
        return runs

    def _outline(self, run: Run) -> np.ndarray:
        """Return all points of a leaf run, or the cached convex hull of a longer run."""
        if run[1] - run[0] <= _LEAF_POINTS:
            return np.arange(*run)
        if run not in self._hulls:
            points = np.concatenate(
                [self._outline(half) for half in self._halves(*run)]
            )
            self._hulls[run] = _convex_hull(self._x, self._y, points)
        return self._hulls[run]


def _split_long_lines(
    tree: _HullTree, lines: list[Run], kept: np.ndarray, tolerance: float
) -> np.ndarray:
    """Split long lines one vertex at a time, marking each in ``kept``, and return the remaining short lines."""
    short_lines = []
    while lines:
        first, last = lines.pop()
        if last - first <= PEELED_POINTS:
            short_lines.append((first, last))
            continue
        vertex, distance = tree.farthest(first, last)
        if distance - tolerance > TIE:
            kept[vertex] = True
            lines += [(first, vertex), (vertex, last)]
    return np.array(short_lines, np.int64).reshape(-1, 2)


def douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep, simplifying all lines from ``first`` to ``last`` together, breadth-first."""
    kept = np.zeros(len(x), dtype=bool)
    kept[first] = kept[last] = True
    depth = 0
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        flat_indices = np.arange(sizes.sum())
        start = np.repeat(first, sizes)
        end = np.repeat(last, sizes)
        interior = start + 1 + flat_indices - np.repeat(offsets, sizes)
        distances = _distances(x, y, interior, start, end)

        is_farthest = (
            distances >= np.repeat(np.maximum.reduceat(distances, offsets), sizes) - TIE
        )
        farthest = np.minimum.reduceat(
            np.where(is_farthest, flat_indices, len(flat_indices)), offsets
        )
        should_split = distances[farthest] - tolerance > TIE
        vertices = interior[farthest[should_split]]
        kept[vertices] = True
        first = np.concatenate([first[should_split], vertices])
        last = np.concatenate([vertices, last[should_split]])
        depth += 1
        if depth == PEELED_DEPTH:
            first, last = _split_long_lines(
                _HullTree(x, y),
                list(zip(first.tolist(), last.tolist())),
                kept,
                tolerance,
            ).T
    return kept
