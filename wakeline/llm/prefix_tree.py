"""Jaccard similarity join between two blocks of globally ordered sets, using a prefix tree built on one block."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np


class OrderedSets(NamedTuple):
    """Sets stored as ascending arrays of ``elements``. ``sizes`` include omitted elements that are unique to a set."""

    elements: Sequence[np.ndarray]
    sizes: np.ndarray


@dataclass(slots=True)
class _Node:
    """A node of a compressed prefix tree.

    ``label`` is the path segment shared by all sets in the subtree. ``least_size`` is the minimum size of those sets,
    and ``most_remaining`` is the maximum number of elements any of them has after this node.
    """

    label: np.ndarray
    least_size: int
    most_remaining: int = 0
    ending: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)

    def split(self, prefix_length: int) -> None:
        """Keep the first ``prefix_length`` elements and move the rest into a child node."""
        child = _Node(
            self.label[prefix_length:],
            self.least_size,
            self.most_remaining,
            self.ending,
            self.children,
        )
        self.label, self.ending, self.children = (
            self.label[:prefix_length],
            [],
            {child.label[0]: child},
        )
        self.most_remaining += len(child.label)


def _insert(node: _Node, set_index: int, path: np.ndarray, size: int) -> None:
    while True:
        length = min(len(path), len(node.label))
        mismatches = np.flatnonzero(path[:length] != node.label[:length])
        prefix_length = mismatches[0] if len(mismatches) else length
        if prefix_length < len(node.label):
            node.split(prefix_length)
        path = path[prefix_length:]
        node.least_size, node.most_remaining = min(node.least_size, size), max(
            node.most_remaining, len(path)
        )
        if not len(path):
            node.ending.append(set_index)
            return
        node = node.children.setdefault(path[0], _Node(path, size))


def find_similar_sets(
    indexed: OrderedSets, probes: OrderedSets, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set_index, probe_indices)``, matching indexed sets to probes with Jaccard similarity >= ``percent``.

    All probes traverse the tree together. Overlap with a node's elements is computed once for the whole subtree. A
    probe is pruned as soon as either it or the subtree has too few remaining elements to reach the threshold.
    """
    alphabet = np.unique(np.concatenate([*indexed.elements, *probes.elements]))
    root = _Node(alphabet[:0], int(indexed.sizes.min()))
    for set_index, (elements, size) in enumerate(zip(*indexed)):
        _insert(root, set_index, alphabet.searchsorted(elements), size)

    lengths = np.array([len(elements) for elements in probes.elements])
    probe_indices = np.arange(len(lengths))
    probe_by_element = probe_indices.repeat(lengths)
    ranks = alphabet.searchsorted(np.concatenate(probes.elements))
    membership = np.zeros((len(alphabet), len(lengths)), bool)
    membership[ranks, probe_by_element] = True
    sorted_keys = probe_by_element * len(alphabet) + ranks
    end_offsets = lengths.cumsum()

    def meets_threshold(
        overlap: np.ndarray, candidates: np.ndarray, size: int
    ) -> np.ndarray:
        return (100 + percent) * overlap >= percent * (probes.sizes[candidates] + size)

    stack = [
        (child, probe_indices, np.zeros_like(probe_indices))
        for child in root.children.values()
    ]
    while stack:
        node, candidates, overlap = stack.pop()
        overlap = overlap + membership[node.label].sum(axis=0)[candidates]
        remaining = end_offsets[candidates] - sorted_keys.searchsorted(
            candidates * len(alphabet) + node.label[-1], side="right"
        )
        can_match = meets_threshold(
            overlap + np.minimum(remaining, node.most_remaining),
            candidates,
            node.least_size,
        )
        candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            stack.extend(
                (child, candidates, overlap) for child in node.children.values()
            )
            for set_index in node.ending:
                yield set_index, candidates[
                    meets_threshold(overlap, candidates, indexed.sizes[set_index])
                ]
