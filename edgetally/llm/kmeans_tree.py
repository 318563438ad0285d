"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 10


class KMeansTree:
    """Recursively splits a sample into up to ``branching`` clusters until each has at most ``leaf_size`` points.

    Node IDs start at 0 for the root. A node without children is a leaf.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> None:
        self.dimensions = sample.shape[1]
        self._children: dict[int, tuple[int, np.ndarray]] = {}
        rng = np.random.default_rng(seed)
        node_members = [np.arange(len(sample))]
        for node, indices in enumerate(node_members):
            if len(indices) > leaf_size:
                centroids, labels = _k_means(
                    sample[indices],
                    min(branching, math.ceil(len(indices) / leaf_size)),
                    rng,
                )
                if len(centroids) > 1:
                    self._children[node] = len(node_members), centroids
                    node_members.extend(
                        indices[labels == child] for child in range(len(centroids))
                    )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if node in self._children:
                first_child, centroids = self._children[node]
                labels = _nearest_centroids(vectors[indices], centroids)
                stack.extend(
                    (first_child + child, indices[labels == child])
                    for child in np.unique(labels).tolist()
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Each descent follows the nearest centroid and pushes its siblings onto a priority queue keyed by
        centroid distance. The next descent starts from the nearest branch in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self._children:
                first_child, centroids = self._children[node]
                distances = np.square(centroids - query).sum(axis=1).tolist()
                (_, node), *siblings = sorted(
                    zip(distances, range(first_child, first_child + len(centroids)))
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` centroids (k-means++ seeding) and each point's label. Identical points form one cluster."""
    seeds = [points[rng.integers(len(points))]]
    min_sq_dists = np.inf
    while len(seeds) < k:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - seeds[-1]).sum(axis=1)
        )
        if not 0 < min_sq_dists.sum() < np.inf:
            break
        seeds.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
    centroids = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        nonempty_clusters, labels = np.unique(
            _nearest_centroids(points, centroids), return_inverse=True
        )
        centroids = np.array(
            [
                points[labels == cluster].mean(axis=0)
                for cluster in range(len(nonempty_clusters))
            ]
        )
    return centroids, labels


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    origin = centroids[0]
    return (
        np.square(centroids - origin).sum(axis=1)
        - 2 * (points - origin) @ (centroids - origin).T
    ).argmin(axis=1)
