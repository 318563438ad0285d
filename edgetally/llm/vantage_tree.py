"""Vantage-point trees (Yianilos, 1993) for Hamming distance search over 64-bit fingerprints."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_CANDIDATES = 4


class _Branch(NamedTuple):
    """An internal node whose children are branches or leaf indices.

    Fingerprints within ``limit`` bits of ``vantage`` go to ``inner``, and the rest to ``outer``.
    """

    vantage: np.uint64
    limit: int
    inner: "_Branch | int"
    outer: "_Branch | int"


class VantageTree:
    """Recursively partitions distinct unsigned fingerprints by their distance from a vantage point.

    ``leaves`` holds the fingerprint indices in each leaf, at most ``leaf_size`` per leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(
            points, np.arange(len(points)), leaf_size, np.random.default_rng(0)
        )

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of the queries that may be within ``radius`` of its points.

        By the triangle inequality, a neighbour's distance from a vantage point differs from the query's
        by at most ``radius``. With a radius of 0, each query therefore visits exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
            else:
                distances = np.bitwise_count(queries[indices] ^ node.vantage)
                stack.append((node.inner, indices[distances <= node.limit + radius]))
                stack.append((node.outer, indices[distances > node.limit - radius]))

    def _grow(
        self,
        points: np.ndarray,
        indices: np.ndarray,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> _Branch | int:
        if len(indices) <= leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        node_points = points[indices]
        candidates = node_points[
            rng.integers(len(node_points), size=_VANTAGE_CANDIDATES)
        ]
        distances = np.bitwise_count(node_points ^ candidates[:, None])
        # Higher distance variance means fewer queries fall near the boundary and have to search both subtrees.
        best_index = distances.var(axis=1).argmax()
        cumulative_counts = np.bincount(distances[best_index]).cumsum()[:-1]
        threshold = int(np.abs(cumulative_counts - len(node_points) / 2).argmin())
        is_inner = distances[best_index] <= threshold
        children = [
            self._grow(points, indices[mask], leaf_size, rng)
            for mask in (is_inner, ~is_inner)
        ]
        return _Branch(candidates[best_index], threshold, *children)
