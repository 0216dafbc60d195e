"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2014)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 10


class KMeansTree:
    """Recursively partitions a sample with k-means into leaves of at most `leaf_size` vectors.

    Leaves are numbered depth-first, so leaves with nearby ids are close in vector space.
    Each split runs a fixed number of iterations, since a poor split only costs extra probes later.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self.dimensions = sample.shape[1]
        self.leaves = 0
        self._children: dict[int, slice] = {}
        self._leaf_at: dict[int, int] = {}
        centres = [np.zeros(self.dimensions)]
        radii = [0.0]
        stack = [(0, sample)]
        while stack:
            node, members = stack.pop()
            num_clusters = min(branching, math.ceil(len(members) / leaf_size))
            clusters = _kmeans(members, num_clusters, rng) if num_clusters > 1 else []
            if len(clusters) < 2:
                self._leaf_at[node] = self.leaves
                self.leaves += 1
                continue
            self._children[node] = slice(len(centres), len(centres) + len(clusters))
            for centre, cluster in clusters:
                stack.append((len(centres), cluster))
                centres.append(centre)
                # Expected maximum offset from the centre along a direction, given the cluster size.
                std_dev = math.sqrt(np.mean((cluster - centre) ** 2))
                radii.append(std_dev * math.sqrt(2 * math.log(len(cluster))))
        self._centres = np.array(centres)
        self._reaches = np.array(radii)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id by descending to the nearest centre at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self._leaf_at:
                leaf_ids[rows] = self._leaf_at[node]
                continue
            children = self._children[node]
            nearest = children.start + _find_nearest_centres(
                vectors[rows], self._centres[children]
            )
            stack += [
                (child, rows[nearest == child]) for child in np.unique(nearest).tolist()
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids best-bin-first, ranking branches by estimated best inner product."""
        norm, queue = np.linalg.norm(query), [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self._leaf_at:
                yield self._leaf_at[node]
                continue
            children = self._children[node]
            priorities = (
                self._centres[children] @ query + norm * self._reaches[children]
            )
            for child, priority in enumerate(priorities.tolist(), children.start):
                heapq.heappush(queue, (-priority, child))


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - 0.5 * np.sum(centres**2, axis=1), axis=1)


def _kmeans(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return up to `max_clusters` (centre, members) pairs, or one if all vectors are equal."""
    unique_rows = np.unique(
        vectors @ rng.standard_normal(vectors.shape[1]), return_index=True
    )[1]
    centres = vectors[rng.permutation(unique_rows)[:max_clusters]]
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centres(vectors, centres)
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    labels = _find_nearest_centres(vectors, centres)
    return [(centres[label], vectors[labels == label]) for label in np.unique(labels)]
