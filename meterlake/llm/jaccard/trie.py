"""A prefix tree of ordered sets for Jaccard similarity search.

Sets with a common prefix share a path, so its overlap with the query is computed only once. A
subtree is pruned as soon as its longest suffix cannot raise the overlap to the threshold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from meterlake.llm.common.arrays import lookup_sorted
from meterlake.llm.common.tasks import Columns


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming `edge` tokens. `members` is a bitmask of its subtree's sets."""

    edge: np.ndarray
    members: int
    smallest_size: int
    longest_rest: int
    ending: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class SetTrie:
    """An index of sets given as ascending tokens. Sizes also count omitted tokens unique to a set.

    Paths start with the highest (most frequent) tokens, which sets are most likely to share.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: Sequence[int], percent: int):
        self._sizes, self._percent = sizes, percent
        self._alphabet = -np.unique(np.concatenate(sets), return_counts=True)[0][::-1]
        self._is_searched = np.zeros(len(self._alphabet), bool)
        self._root = _Node(self._alphabet[:0], 0, 0, 0)
        for set_id, tokens in enumerate(sets):
            self._insert(set_id, self._spelled(tokens))

    def search(
        self,
        tokens: np.ndarray,
        size: int,
        candidate_mask: int,
        on_match: Callable[[int], int],
    ) -> None:
        """Call `on_match` with the index of each similar set in `candidate_mask`.

        The callback returns a bitmask of sets to exclude from the rest of the search.
        """
        path = self._spelled(tokens)
        if 100 * len(path) < self._percent * size:
            return
        self._is_searched[path] = True
        stack = [(child, 0) for child in self._root.children.values()]
        while stack and candidate_mask:
            node, overlap = stack.pop()
            if not node.members & candidate_mask:
                continue
            overlap += np.count_nonzero(self._is_searched[node.edge])
            remaining = len(path) - path.searchsorted(node.edge[-1], "right")
            max_overlap = overlap + min(remaining, node.longest_rest)
            if not self._suffices(max_overlap, size, node.smallest_size):
                continue
            for set_id in node.ending:
                if candidate_mask >> set_id & 1 and self._suffices(
                    overlap, size, self._sizes[set_id]
                ):
                    candidate_mask &= ~on_match(set_id)
            stack += ((child, overlap) for child in node.children.values())
        self._is_searched[path] = False

    def _suffices(self, overlap: int, size: int, other_size: int) -> bool:
        return 100 * overlap >= self._percent * (size + other_size - overlap)

    def _spelled(self, tokens: np.ndarray) -> np.ndarray:
        """Encode tokens as ascending indices into the trie's alphabet, dropping unknown tokens."""
        indices = lookup_sorted(self._alphabet, -tokens[::-1])
        return indices[indices < len(self._alphabet)]

    def _insert(self, set_id: int, path: np.ndarray) -> None:
        node, size = self._root, self._sizes[set_id]
        while len(path):
            child = node.children.setdefault(int(path[0]), _Node(path, 0, size, 0))
            mismatches = np.flatnonzero(
                child.edge[: len(path)] != path[: len(child.edge)]
            )
            prefix_length = (
                mismatches[0] if len(mismatches) else min(len(path), len(child.edge))
            )
            if prefix_length < len(child.edge):
                child = node.children[int(path[0])] = _split_edge(child, prefix_length)
            node, path = child, path[prefix_length:]
            node.members |= 1 << set_id
            node.smallest_size = min(node.smallest_size, size)
            node.longest_rest = max(node.longest_rest, len(path))
        node.ending.append(set_id)


def _split_edge(node: _Node, prefix_length: int) -> _Node:
    """Split the edge of `node` after `prefix_length` tokens and return the new parent."""
    prefix, node.edge = node.edge[:prefix_length], node.edge[prefix_length:]
    max_suffix_length = len(node.edge) + node.longest_rest
    return _Node(
        prefix,
        node.members,
        node.smallest_size,
        max_suffix_length,
        children={int(node.edge[0]): node},
    )


class _UnionFind:
    """Union-find over labels. Each root is the smallest label and has a bitmask of indexed sets."""

    def __init__(self, indexed_labels: Sequence[int]):
        self.parents: dict[int, int] = {}
        self._residents: dict[int, int] = {}
        for set_id, label in enumerate(indexed_labels):
            self._residents[label] = self._residents.get(label, 0) | 1 << set_id

    def root(self, label: int) -> int:
        while (parent := self.parents.get(label)) is not None:
            self.parents[label], label = self.parents.get(parent, parent), parent
        return label

    def residents_with(self, label: int) -> int:
        return self._residents.get(self.root(label), 0)

    def unite(self, label: int, other: int) -> int:
        """Merge two distinct components and return their combined bitmask of indexed sets."""
        low, high = sorted((self.root(label), self.root(other)))
        self.parents[high] = low
        self._residents[low] = self._residents.get(low, 0) | self._residents.pop(
            high, 0
        )
        return self._residents[low]


def link_tile(tile: pa.Table, percent: int) -> Columns:
    """Index a tile's `is_resident` sets, probe them, and return merged components and their roots.

    Sets that are already connected are not compared, so each set in a near-duplicate cluster costs
    about one search path and produces one link.
    """
    sizes = tile["size"].to_pylist()
    labels = tile["component"].to_pylist()
    sets = tile["tokens"].to_numpy()
    indexed_rows = np.flatnonzero(tile["is_resident"].to_numpy()).tolist()
    if not indexed_rows:
        return [], []
    trie = SetTrie(sets[indexed_rows], [sizes[row] for row in indexed_rows], percent)
    components = _UnionFind([labels[row] for row in indexed_rows])
    set_id_by_row = {row: set_id for set_id, row in enumerate(indexed_rows)}
    for row in np.flatnonzero(tile["is_probe"].to_numpy()).tolist():
        # Compare an indexed set only with earlier ones, so that no pair is checked twice.
        eligible_mask = (1 << set_id_by_row.get(row, len(indexed_rows))) - 1
        if candidate_mask := eligible_mask & ~components.residents_with(labels[row]):

            def merge_match(set_id: int, label: int = labels[row]) -> int:
                return components.unite(label, labels[indexed_rows[set_id]])

            trie.search(sets[row], sizes[row], candidate_mask, merge_match)
    merged_labels = list(components.parents)
    return merged_labels, [components.root(label) for label in merged_labels]
