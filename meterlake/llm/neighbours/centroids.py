"""The in-memory part of the index: balanced cluster centroids and a graph for searching them.

All vectors are L2-normalised, and distances are cosine distances (1 - cosine similarity).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_SPLIT_PASSES = 4
_REFINING_PASSES = 3
_NEAR_LINKS = 16
_MIN_ENTRY_POINTS = 32
_ROWS_PER_BATCH = 256
# Added to all distances so that their ratios stay defined when a vector equals a centroid.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph linking each centroid to its nearest neighbours and a few distant ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int, seed: int) -> Self:
        """Fit and link `num_clusters` balanced clusters, capped at one per distinct vector."""
        sample = np.unique(sample.astype(np.float32), axis=0)
        rng = np.random.default_rng(seed)
        centroids = np.array(
            _fit_balanced_centroids(sample, min(num_clusters, len(sample)), rng)
        )
        for _ in range(_REFINING_PASSES):
            sums = _TOLERANCE * centroids
            np.add.at(sums, _find_exact_nearest(sample, centroids, 1)[:, 0], sample)
            centroids = _l2_normalise(sums)
        # Centroids are in split-tree order, so these strides link to all the other branches.
        strides = 4 ** np.arange((len(centroids).bit_length() + 1) // 2)
        node_ids = np.arange(len(centroids))[:, None]
        neighbours = _find_exact_nearest(
            centroids, centroids, min(_NEAR_LINKS + 1, len(centroids))
        )
        links = np.sort(
            np.hstack([neighbours, (node_ids + strides) % len(centroids)]), axis=1
        )
        links[:, 1:] = np.where(links[:, 1:] == links[:, :-1], node_ids, links[:, 1:])
        return cls(centroids, links)

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and distances of the `count` approximate nearest centroids, nearest first."""
        count = min(count, len(self.centroids))
        results = [
            self._walk(batch.astype(np.float32), count)
            for batch in _split_into_batches(vectors)
        ]
        centroid_ids, distances = map(np.concatenate, zip(*results))
        return centroid_ids, np.maximum(distances, 0) + _TOLERANCE

    def assign(
        self, vectors: np.ndarray, replicas: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning flattened list ids and a count per vector.

        Each vector goes to its nearest list and to others within `max_ratio` times that distance,
        up to `replicas` in total. A list is skipped if its centroid is closer to an already
        assigned centroid than to the vector, since a query that probes one is likely to probe both.
        """
        list_ids, distances = self.nearest(vectors, 2 * replicas + 8)
        is_assigned = distances <= max_ratio * distances[:, :1]
        candidates = self.centroids[list_ids]
        pairwise_distances = 1 - candidates @ candidates.swapaxes(1, 2)
        for rank in range(1, list_ids.shape[1]):
            is_covered = is_assigned[:, :rank] & (
                pairwise_distances[:, rank, :rank] < distances[:, [rank]]
            )
            is_assigned[:, rank] &= ~is_covered.any(axis=1) & (
                is_assigned[:, :rank].sum(axis=1) < replicas
            )
        return list_ids[is_assigned], is_assigned.sum(axis=1)

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search over the graph, vectorised across all input vectors."""
        num_centroids = len(self.centroids)
        num_entry_points = min(max(beam_width, _MIN_ENTRY_POINTS), num_centroids)
        entry_points = np.arange(num_entry_points) * num_centroids // num_entry_points
        is_visited = np.zeros((len(vectors), num_centroids), bool)
        is_visited[:, entry_points] = True
        distances = 1 - vectors @ self.centroids[entry_points].T
        top_indices = np.argsort(distances, axis=1)[:, :beam_width]
        beam = entry_points[top_indices]
        distances = np.take_along_axis(distances, top_indices, axis=1)
        is_open = np.ones(beam.shape, bool)
        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            positions = is_open[rows].argmax(axis=1)
            is_open[rows, positions] = False
            neighbours = self.links[beam[rows, positions]]
            is_new = ~is_visited[rows[:, None], neighbours]
            is_visited[rows[:, None], neighbours] = True
            neighbour_distances = 1 - np.einsum(
                "rld,rd->rl", self.centroids[neighbours], vectors[rows]
            )
            neighbour_distances[~is_new] = np.inf
            top_indices = np.hstack([distances[rows], neighbour_distances]).argsort(
                axis=1, kind="stable"
            )[:, :beam_width]
            for state, new_values in (
                (beam, neighbours),
                (distances, neighbour_distances),
                (is_open, is_new),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], new_values]), top_indices, axis=1
                )
        return beam, distances


def _fit_balanced_centroids(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list:
    """Fit centroids by bisecting k-means, fixing each split's size ratio to balance clusters."""
    if num_clusters == 1:
        return [_l2_normalise(vectors.mean(axis=0))]
    split_index = len(vectors) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(vectors.shape[1], np.float32)
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            vectors[np.argpartition(vectors @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    left_centroids = _fit_balanced_centroids(left, num_clusters // 2, rng)
    return left_centroids + _fit_balanced_centroids(
        right, num_clusters - num_clusters // 2, rng
    )


def _find_exact_nearest(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    similarities = (batch @ centroids.T for batch in _split_into_batches(vectors))
    if count == 1:
        return np.concatenate(
            [batch.argmax(axis=1, keepdims=True) for batch in similarities]
        )
    return np.concatenate(
        [np.argpartition(batch, -count)[:, -count:].copy() for batch in similarities]
    )


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-30)
