"""Exact, batched maximum inner product search within one shard, based on Ram and Gray (2012)."""

from dataclasses import dataclass

import numpy as np

LOWEST_SCORE = np.iinfo(np.int64).min
HIGHEST_ID = np.iinfo(np.int64).max

_FLOAT64_EXACT_LIMIT = 2.0**52
# Relative padding for each radius, so that rounding error in a bound never prunes a tied vector.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Ball:
    center: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple["_Ball", ...]


class BallTree:
    """Ball tree over integer ``vectors``. Scores within a node are bounded above by ``q.center + |q| * radius``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128):
        self.ids, self.vectors = ids, vectors
        self._points = vectors.astype(np.float64)
        self._leaf_size = leaf_size
        self.root = self._enclose(np.arange(len(ids)))

    def _enclose(self, rows: np.ndarray) -> _Ball:
        points = self._points[rows]
        center = points.mean(axis=0)
        distances = np.linalg.norm(points - center, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(center)
        )
        if len(rows) <= self._leaf_size:
            return _Ball(center, radius, rows, ())
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        sorted_rows = rows[np.argsort(points @ (right_pivot - left_pivot))]
        return _Ball(
            center,
            radius,
            rows,
            tuple(map(self._enclose, np.array_split(sorted_rows, 2))),
        )


class TopKSearch:
    """Branch-and-bound top-k search for a batch of queries.

    ``scores`` and ``ids`` hold each query's current top ``k``, best first. They are initialized to the query's
    *floor*, the kth-best result from other shards, so candidates that cannot beat it are pruned immediately.
    """

    def __init__(
        self,
        queries: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._points = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.n_scored = 0

    def run(self, tree: BallTree, excluded_ids: np.ndarray | None = None) -> None:
        """Search ``tree`` and update the top-k results, optionally excluding one id per query."""

        def search_node(node: _Ball, query_idx: np.ndarray, bounds: np.ndarray) -> None:
            query_idx = query_idx[bounds >= self.scores[query_idx, -1]]
            if len(query_idx) == 0:
                return
            if not node.halves:
                self._scan(tree, node, query_idx, excluded_ids)
                return
            left, right = node.halves
            left_bounds = self._bounds(left, query_idx)
            right_bounds = self._bounds(right, query_idx)
            left_first = left_bounds >= right_bounds
            search_node(left, query_idx[left_first], left_bounds[left_first])
            search_node(right, query_idx, right_bounds)
            search_node(left, query_idx[~left_first], left_bounds[~left_first])

        all_query_idx = np.arange(len(self._queries))
        search_node(tree.root, all_query_idx, self._bounds(tree.root, all_query_idx))

    def _bounds(self, node: _Ball, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(
            self._points[query_idx] @ node.center
            + self._lengths[query_idx] * node.radius,
            LOWEST_SCORE,
        )

    def _scan(
        self,
        tree: BallTree,
        leaf: _Ball,
        query_idx: np.ndarray,
        excluded_ids: np.ndarray | None,
    ) -> None:
        vectors = tree.vectors[leaf.rows]
        if (
            self._lengths[query_idx].max() * (np.linalg.norm(leaf.center) + leaf.radius)
            < _FLOAT64_EXACT_LIMIT
        ):
            scores = (self._points[query_idx] @ vectors.T.astype(np.float64)).astype(
                np.int64
            )
        else:
            exact_scores = self._queries[query_idx].astype(object) @ vectors.T.astype(
                object
            )
            scores = np.clip(exact_scores, LOWEST_SCORE, HIGHEST_ID).astype(np.int64)
        self.n_scored += scores.size

        ids = tree.ids[leaf.rows]
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        beats_kth = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        if excluded_ids is not None:
            beats_kth &= ids != excluded_ids[query_idx, None]
        improved = beats_kth.any(axis=1)
        query_idx = query_idx[improved]
        beats_kth = beats_kth[improved]
        scores = scores[improved]
        scores = np.hstack(
            [self.scores[query_idx], np.where(beats_kth, scores, LOWEST_SCORE)]
        )
        ids = np.hstack([self.ids[query_idx], np.where(beats_kth, ids, HIGHEST_ID)])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
