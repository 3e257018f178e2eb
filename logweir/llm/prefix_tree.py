"""A prefix tree of ordered sets that matches a batch of probe sets in a single traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from logweir.llm.batches import lengths_to_offsets

# Number of elements to traverse along an edge before rechecking the pruning bounds.
_STEP = 128


@dataclass(frozen=True)
class WeightedSets:
    """Sets of weighted elements, encoded as integer ids in a global order.

    Attributes:
        elements: Concatenated element ids of all sets, ascending within each set.
        offsets: Start offset of each set, followed by the end offset of the last.
        sizes: Total weight of each set, including unlisted elements that are unique to it.
    """

    elements: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)


@dataclass
class _Node:
    """A node covering the sorted sets ``[first, last)``, whose common prefix ends with ``edge``."""

    edge: np.ndarray
    first: int
    last: int
    ending: int
    children: list["_Node"]


class PrefixTree:
    """A compressed trie that indexes sets by prefix. Each non-branching path is a single edge."""

    def __init__(self, sets: WeightedSets, weights: np.ndarray):
        paths = [sets.elements[start:end] for start, end in pairwise(sets.offsets)]
        self._order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._weights = weights
        self._sizes = sets.sizes[self._order]
        self._listed = np.diff(
            lengths_to_offsets(weights[sets.elements])[sets.offsets]
        )[self._order]
        self._elements = np.unique(sets.elements)
        self._root = _build_tree([paths[i] for i in self._order])

    def similar(
        self, probes: WeightedSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets, each with the probes whose Jaccard similarity meets the threshold.

        Each probe's overlap with the current path is computed once for all sets in the subtree.
        A similarity of ``t`` requires an overlap of ``t / (1 + t)`` times the sum of both sizes. A
        probe is pruned when its remaining weight, or that of the subtree's sets, cannot reach this.
        """
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator
        probe_index = _ProbeIndex(probes, self._weights, self._elements)
        stack = [
            (self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64), 0)
        ]
        while stack:
            node, candidates, overlap, path_weight = stack.pop()
            sizes, indexed_weights = (
                values[node.first : node.last] for values in (self._sizes, self._listed)
            )
            min_size = sizes.min()
            upper_bound = (overlap_factor * indexed_weights - size_factor * sizes).max()
            for start in range(0, len(node.edge), _STEP):
                segment = node.edge[start : start + _STEP]
                overlap = overlap + probe_index.overlap(segment, candidates)
                path_weight += self._weights[segment].sum()
                deficit = (
                    size_factor * probes.sizes[candidates] - overlap_factor * overlap
                )
                probe_can_match = (
                    overlap_factor * probe_index.after(segment[-1], candidates)
                    - size_factor * min_size
                    >= deficit
                )
                can_match = probe_can_match & (
                    upper_bound - overlap_factor * path_weight >= deficit
                )
                candidates, overlap = candidates[can_match], overlap[can_match]
                if not len(candidates):
                    break
            else:
                for position in range(node.first, node.first + node.ending):
                    required = size_factor * (
                        probes.sizes[candidates] + self._sizes[position]
                    )
                    yield self._order[position], candidates[
                        overlap_factor * overlap >= required
                    ]
                stack += [
                    (child, candidates, overlap, path_weight) for child in node.children
                ]


class _ProbeIndex:
    """A bitmap index from tree elements to probes, with each probe's weight after a given element."""

    def __init__(
        self, probes: WeightedSets, weights: np.ndarray, tree_elements: np.ndarray
    ):
        probe_ids = np.repeat(np.arange(len(probes)), np.diff(probes.offsets))
        self._weights = weights.astype(float)
        self._keys = probe_ids * len(weights) + probes.elements
        self._before = lengths_to_offsets(weights[probes.elements])
        self._totals = self._before[probes.offsets[1:]]
        # Elements that are not in the tree map to an extra last row, which is never read.
        self._rows = np.full(len(weights), len(tree_elements))
        self._rows[tree_elements] = np.arange(len(tree_elements))
        self._bits = np.zeros((len(tree_elements) + 1, len(probes) // 8 + 1), np.uint8)
        byte_indices = (self._rows[probes.elements], probe_ids // 8)
        np.bitwise_or.at(
            self._bits, byte_indices, (128 >> probe_ids % 8).astype(np.uint8)
        )

    def overlap(self, elements: np.ndarray, probe_ids: np.ndarray) -> np.ndarray:
        membership = np.unpackbits(self._bits[self._rows[elements]], axis=1).take(
            probe_ids, axis=1
        )
        return (self._weights[elements] @ membership).astype(np.int64)

    def after(self, element: int, probe_ids: np.ndarray) -> np.ndarray:
        suffix_starts = self._keys.searchsorted(
            probe_ids * len(self._weights) + element, "right"
        )
        return self._totals[probe_ids] - self._before[suffix_starts]


def _build_tree(paths: list[np.ndarray]) -> _Node:
    """Build a compressed trie from sorted paths and return its root."""
    prefix_lengths = np.array(
        [_common_prefix_length(a, b) for a, b in pairwise(paths)], int
    )
    roots: list[_Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, first, last, parent_depth = stack.pop()
        subtree_prefix_lengths = prefix_lengths[first : last - 1]
        depth = subtree_prefix_lengths.min(initial=len(paths[first]))
        node = _Node(paths[first][parent_depth:depth], first, last, 0, [])
        siblings.append(node)
        for start, end in pairwise(
            [
                first,
                *(first + 1 + np.flatnonzero(subtree_prefix_lengths == depth)),
                last,
            ]
        ):
            if len(paths[start]) == depth:
                node.ending += 1
            else:
                stack.append((node.children, start, end, depth))
    return roots[0]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:length] != b[:length])
    return mismatches[0] if len(mismatches) else length
