"""Set similarity join within a single block, using prefix tree traversal."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from windrow.llm.ragged import RaggedArray


class Node(NamedTuple):
    """A node for the sets ``[first, end)`` in tree order, which share a prefix of length ``depth``.

    ``edge`` holds the part of that prefix not covered by the parent. A leaf contains one set.
    """

    first: int
    end: int
    depth: int
    edge: np.ndarray


class PrefixTree:
    """A path-compressed trie over sorted sets of non-negative integers, selected by ``members``."""

    def __init__(self, sets: RaggedArray, members: np.ndarray):
        rows = list(sets.rows())
        self.members = np.array(
            sorted(members, key=lambda i: rows[i].astype(">u4").tobytes())
        )
        self._paths = [rows[member] for member in self.members]
        self._agreed = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)]
        )
        self.root = self._node(0, len(members), 0)

    def children(self, node: Node) -> Iterator[Node]:
        """Iterate over the children of an internal node."""
        splits = np.flatnonzero(self._agreed[node.first : node.end - 1] == node.depth)
        bounds = [node.first, *(splits + node.first + 1).tolist(), node.end]
        return (self._node(first, end, node.depth) for first, end in pairwise(bounds))

    def _node(self, first: int, end: int, parent_depth: int) -> Node:
        path = self._paths[first]
        depth = (
            len(path) if end - first == 1 else int(self._agreed[first : end - 1].min())
        )
        return Node(first, end, depth, path[parent_depth:depth])


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def find_similar_pairs(
    sets: RaggedArray, indexed: np.ndarray, probes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (indexed set, probe) pairs whose Jaccard similarity is at least ``threshold``.

    ``indexed`` and ``probes`` are indices of sorted, non-empty ``sets``; a pair whose sets appear
    on both sides is returned once. All probes traverse the tree together. The overlap with an edge
    is computed once for its whole subtree, and a probe is pruned from a subtree as soon as the
    remaining elements on either side are too few to reach the required overlap.
    """
    pairs = [np.empty((2, 0), np.int64)]
    if not len(indexed) or not len(probes):
        return tuple(pairs[0])
    sizes = sets.lengths
    paths, num_elements = _shared_elements(sets)
    lengths, set_ids = paths.lengths, paths.owners()
    membership = np.zeros((num_elements, sets.size), bool)
    membership[paths.values, set_ids] = True
    composite_keys = set_ids * num_elements + paths.values

    tree = PrefixTree(paths, indexed)
    tree_ranks = np.full(sets.size, len(indexed))
    tree_ranks[tree.members] = np.arange(len(indexed))
    # To avoid duplicate pairs, a set that is also a probe matches only later probes. Others match any.
    rank_cutoffs = np.where(np.isin(tree.members, probes), np.arange(len(indexed)), -1)
    stack = [(tree.root, probes, np.zeros(len(probes), np.int64), lengths[probes])]
    while stack:
        node, active_probes, overlap, remaining = stack.pop()
        if len(node.edge):
            overlap = (
                overlap
                + membership[node.edge].sum(axis=0, dtype=np.int32)[active_probes]
            )
            suffix_starts = np.searchsorted(
                composite_keys, active_probes * num_elements + node.edge[-1], "right"
            )
            remaining = paths.offsets[active_probes + 1] - suffix_starts
        subtree_sets = tree.members[node.first : node.end]
        # No elements remain at a leaf, so these bounds are the exact intersection and union sizes.
        max_overlap = overlap + np.minimum(
            remaining, lengths[subtree_sets].max() - node.depth
        )
        min_difference = np.maximum(
            node.depth - overlap, sizes[subtree_sets].min() - max_overlap
        )
        min_union = sizes[active_probes] + min_difference
        is_candidate = (
            max_overlap * threshold.denominator >= min_union * threshold.numerator
        )
        is_candidate &= (
            tree_ranks[active_probes] > rank_cutoffs[node.first : node.end].min()
        )
        active_probes = active_probes[is_candidate]
        if len(subtree_sets) == 1:
            pairs.append(
                np.stack([np.full(len(active_probes), subtree_sets[0]), active_probes])
            )
        elif len(active_probes):
            state = active_probes, overlap[is_candidate], remaining[is_candidate]
            stack.extend((child, *state) for child in tree.children(node))
    return tuple(np.concatenate(pairs, axis=1))


def _shared_elements(sets: RaggedArray) -> tuple[RaggedArray, int]:
    """Keep only elements found in multiple sets, reindexed in order, and also return their count."""
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    dense_ids = np.cumsum(is_shared) - 1
    return RaggedArray(dense_ids[inverse], sets.offsets).where(is_shared[inverse]), int(
        is_shared.sum()
    )
