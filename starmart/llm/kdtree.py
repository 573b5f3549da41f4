"""KD-tree for batched maximum inner product search over one shard of integer vectors."""

import heapq
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max


class KDTree:
    """A node with a tight bounding box. Leaves hold points; other nodes split at the median of the widest dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        high, low = points.max(axis=0), points.min(axis=0)
        self.corners = np.concatenate([high, low])
        self.lowest_id = ids.min()
        self.halves: list[KDTree] = []
        if len(ids) <= leaf_size:
            self.ids, self.points = ids, points
        else:
            # Split equal points by id so that whole subtrees can be pruned even when scores tie.
            order = np.lexsort((ids, points[:, np.argmax(high.astype(float) - low)]))
            self.halves = [
                KDTree(ids[indices], points[indices], leaf_size)
                for indices in np.array_split(order, 2)
            ]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: "BestLists"
    ) -> int:
        """Update ``top_k`` with each query's best matches, excluding itself, and return the number of scores computed.

        Nodes are visited best-first by their highest upper bound. A node is pruned for a query once its upper bound
        can no longer beat that query's k-th result.
        """
        # The upper bound uses the box maximum for positive query coordinates and the box minimum for the rest.
        signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        tiebreaker, num_scored = count(), 0
        frontier = [
            (
                0,
                next(tiebreaker),
                self,
                np.arange(len(queries)),
                _inner_products(signed_parts, self.corners[None])[:, 0],
            )
        ]
        while frontier:
            *_, node, active, bounds = heapq.heappop(frontier)
            active = active[top_k.would_take(active, bounds, node.lowest_id)]
            if not len(active):
                continue
            if node.halves:
                child_bounds = _inner_products(
                    signed_parts[active],
                    np.stack([child.corners for child in node.halves]),
                ).T
                for child, bounds in zip(node.halves, child_bounds):
                    heapq.heappush(
                        frontier,
                        (-int(bounds.max()), next(tiebreaker), child, active, bounds),
                    )
            else:
                scores = _inner_products(queries[active], node.points)
                num_scored += scores.size
                is_candidate = top_k.would_take(active[:, None], scores, node.ids) & (
                    query_ids[active, None] != node.ids
                )
                query_indices, point_indices = np.nonzero(is_candidate)
                top_k.take(
                    active[query_indices],
                    scores[query_indices, point_indices],
                    node.ids[point_indices],
                )
        return num_scored


class BestLists:
    """The top-k ``scores`` and ``ids`` for each query, with ties broken by the smaller id.

    Each list is initialized with its lower bound: the k-th result found elsewhere, or ``NO_SCORE``.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray):
        self._k = k
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.found = np.zeros(len(floor_scores), np.int64)

    def would_take(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[query_indices, -1]
        kth_ids = self.ids[query_indices, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)

    def take(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated_queries, candidate_counts = np.unique(query_indices, return_counts=True)
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self._k), query_indices]
        )
        scores = np.concatenate([self.scores[updated_queries].ravel(), scores])
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            (np.cumsum(candidate_counts + self._k) - candidate_counts - self._k)[
                :, None
            ]
            + np.arange(self._k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
        self.found[updated_queries] = np.minimum(
            self.found[updated_queries] + candidate_counts, self._k
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clipped to the int64 range. Uses float64 when no sum can exceed 2^53."""
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    if np.abs(left_doubles).max() * np.abs(right_doubles).max() * left.shape[1] < 2**53:
        return (left_doubles @ right_doubles.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, NO_SCORE + 1, _MAX_SCORE
    ).astype(np.int64)
