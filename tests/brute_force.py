"""Brute-force Python reference implementations for logic that can't be expressed in SQL."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date

import zstandard

from wakeline.schemas import CSV_FIELDS


def group_by[T](
    items: Iterable[T], key: Callable[[T], Hashable]
) -> dict[Hashable, list[T]]:
    """Group items by key, preserving input order."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_file_date(file_name: str) -> date | None:
    """Parse the date from a daily file's name, or return None if the name or date is invalid."""
    match = re.fullmatch(r"ais-(\d{4}-\d\d-\d\d)\.csv(\.zst)?", file_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def file_lines(file: dict) -> list[list[str]] | None:
    """Split a daily file's header and records into fields, or return None if the file is unreadable."""
    file_name = file["file_name"]
    content = file["file_bytes"]
    if not file_name.endswith((".csv", ".csv.zst")):
        return None
    try:
        if file_name.endswith(".zst"):
            compressed, content = content, b""
            while compressed:
                decompressor = zstandard.ZstdDecompressor().decompressobj()
                content += decompressor.decompress(compressed)
                if not decompressor.eof:
                    return None
                compressed = decompressor.unused_data
        lines = re.split(r"\r?\n", content.decode())
    except (zstandard.ZstdError, UnicodeDecodeError):
        return None
    return [next(csv.reader([line])) for line in lines if line] if lines[0] else None


def read_file_records(file: dict) -> list[dict]:
    """Return a daily file's records as dicts keyed by CSV field name, or an empty list if it is unreadable."""
    header, *records = file_lines(file) or [[]]
    record_dicts = [
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in records
    ]
    return [
        {name: record.get(name) or None for name in CSV_FIELDS}
        for record in record_dicts
    ]


def distance_nm(a: dict, b: dict) -> float:
    """Return the great-circle distance in nautical miles between two rows with a longitude and a latitude."""
    lon1, lat1, lon2, lat2 = map(
        math.radians, (a["longitude"], a["latitude"], b["longitude"], b["latitude"])
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 3440.065 * math.asin(min(1, math.sqrt(haversine)))


def components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Find the connected components of a graph using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = [], set(nodes)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        result.append(component)
        unvisited -= component
    return result


def douglas_peucker(points: list[complex], tolerance: float) -> set[int]:
    """Return the indexes of the points retained by recursive Douglas-Peucker simplification."""

    def simplify(first: int, last: int) -> set[int]:
        segment = points[last] - points[first]
        distances = {}
        for i in range(first + 1, last):
            offset = points[i] - points[first]
            distances[i] = abs(
                offset
                - segment * min(1, max(0, (offset / segment).real if segment else 0))
            )
        max_distance = max(distances.values(), default=0)
        split_index = next(
            (
                i
                for i, distance in distances.items()
                if distance >= max_distance - 1e-12
            ),
            None,
        )
        if split_index is None or distances[split_index] - tolerance <= 1e-12:
            return {first, last}
        return simplify(first, split_index) | simplify(split_index, last)

    return simplify(0, len(points) - 1)


def page_rank(edges: dict[tuple, float]) -> dict:
    """Compute weighted PageRank with a fixed number of power iterations."""
    nodes = {node for edge in edges for node in edge}
    out_weights = {
        node: sum(weight for (origin, _), weight in edges.items() if origin == node)
        for node in nodes
    }
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(300):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        new_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for (origin, target), weight in edges.items():
            new_scores[target] += 0.85 * scores[origin] * weight / out_weights[origin]
        scores = new_scores
    return scores


def shortest_routes(edges: dict[tuple, float]) -> list[tuple]:
    """Return (origin, target, cost, hops, direct cost) for all-pairs shortest paths, using Floyd-Warshall."""
    shortest = {edge: (cost, 1) for edge, cost in edges.items()}
    for via in {node for edge in edges for node in edge}:
        inbound = [
            (origin, route)
            for (origin, target), route in shortest.items()
            if target == via
        ]
        outbound = [
            (target, route)
            for (origin, target), route in shortest.items()
            if origin == via
        ]
        for origin, (in_cost, in_hops) in inbound:
            for target, (out_cost, out_hops) in outbound:
                if origin != target:
                    route = (in_cost + out_cost, in_hops + out_hops)
                    shortest[origin, target] = min(
                        shortest.get((origin, target), route), route
                    )
    return [(*pair, *route, edges.get(pair)) for pair, route in shortest.items()]
