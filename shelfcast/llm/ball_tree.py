"""Exact maximum inner product search within one shard, using branch and bound on a ball tree.

For a query q, the score of any point in a ball with centre c and radius r is at most q.c + r|q|
(Ram and Gray, 2012). Queries traverse the tree in batches, so each leaf costs one matrix product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

# Relative tolerance added to every bound to cover floating-point summation error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _BallNode:
    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: tuple[int, ...]

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return queries @ self.centre + self.radius * norms


class _TopK:
    """Running top-k points per query. Empty slots hold its minimum score and a sentinel index."""

    def __init__(self, min_scores: np.ndarray, k: int, no_point: int) -> None:
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.points = np.full(self.scores.shape, no_point)

    def offer(
        self, queries: np.ndarray, points: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a matrix of candidate scores into the top k. Ties go to the lower point index."""
        kth_score = self.scores[queries, -1:]
        kth_point = self.points[queries, -1:]
        wins_tie = (scores == kth_score) & (points < kth_point)
        rows, columns = np.nonzero((scores > kth_score) | wins_tie)
        changed = queries[np.unique(rows)]
        k = self.scores.shape[1]
        all_queries = np.concatenate([np.repeat(changed, k), queries[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, columns]]
        )
        all_points = np.concatenate([self.points[changed].ravel(), points[columns]])
        order = np.lexsort((all_points, -all_scores, all_queries))
        top_k = order[all_queries[order].searchsorted(changed)[:, None] + np.arange(k)]
        self.scores[changed], self.points[changed] = (
            all_scores[top_k],
            all_points[top_k],
        )


class BallTree:
    """An index of vectors with unique integer ids. ``scored`` counts inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 256
    ) -> None:
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.scored = 0
        self._balls: list[_BallNode] = []
        self._root = self._grow(np.arange(len(ids)), leaf_size)

    def _grow(self, points: np.ndarray, leaf_size: int) -> int:
        vectors = self.vectors[points]
        centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - centre, axis=1)
        children = ()
        if len(points) > leaf_size:
            pivot_a = vectors[distances.argmax()]
            pivot_b = vectors[np.linalg.norm(vectors - pivot_a, axis=1).argmax()]
            projection_order = np.argsort(vectors @ (pivot_a - pivot_b), kind="stable")
            halves = np.array_split(points[projection_order], 2)
            children = tuple(self._grow(half, leaf_size) for half in halves)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        self._balls.append(_BallNode(centre, radius, points, children))
        return len(self._balls) - 1

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, id, score) for each query's top k points at or above ``min_scores``.

        ``excluded`` gives one id per query to omit from its results. Nodes are visited best-first
        by upper bound, and pruned for queries whose kth score already exceeds their bound.
        """
        norms = np.linalg.norm(queries, axis=1)
        top_k = _TopK(min_scores, min(k, len(self.ids)), no_point=len(self.ids))
        heap = [
            (0.0, self._root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while heap:
            _, node_index, active, bounds = heapq.heappop(heap)
            ball = self._balls[node_index]
            active = active[bounds >= top_k.scores[active, -1]]
            if not active.size:
                continue
            for child in ball.children:
                bounds = self._balls[child].upper_bounds(queries[active], norms[active])
                heapq.heappush(heap, (-bounds.max(), child, active, bounds))
            if not ball.children:
                scores = queries[active] @ self.vectors[ball.points].T
                if excluded is not None:
                    scores[excluded[active, None] == self.ids[ball.points]] = np.nan
                top_k.offer(active, ball.points, scores)
                self.scored += scores.size
        rows, ranks = np.nonzero(top_k.points < len(self.ids))
        return rows, self.ids[top_k.points[rows, ranks]], top_k.scores[rows, ranks]
