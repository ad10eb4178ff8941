"""A KD-tree over one shard of vectors, with best-first search vectorized across a block of queries."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rooftally.llm.arrays import find_run_offsets

LEAF_SIZE = 128

# The number of nodes expanded per step grows by one each time this many nodes have been expanded.
_NODES_PER_EXPANSION = 4

_MAX_ID = np.iinfo(np.int64).max


class Metric(NamedTuple):
    """Functions that score queries against points and give each query's upper bound within a bounding box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


METRICS = {
    "inner_product": Metric(
        lambda queries, points: queries @ points.T,
        lambda queries, low, high: np.maximum(queries * low, queries * high).sum(
            axis=1
        ),
    ),
    "euclidean": Metric(
        lambda queries, points: -np.square(queries[:, None] - points).sum(axis=2),
        lambda queries, low, high: -np.square(
            queries - np.clip(queries, low, high)
        ).sum(axis=1),
    ),
}


class QueryBlock:
    """A block of queries and their running top ``k``, best first. Empty slots hold the sentinel score ``nothing``."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, k: int, metric: str
    ) -> None:
        self.ids = ids
        self.points = points
        self.metric = metric
        self.nothing = -np.inf if points.dtype.kind == "f" else -_MAX_ID
        self.best_scores = np.full((len(ids), k), self.nothing, points.dtype)
        self.best_ids = np.full((len(ids), k), _MAX_ID)

    def would_enter(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate would displace the k-th best result of the corresponding query in ``rows``."""
        kth_scores = self.best_scores[rows, -1]
        kth_ids = self.best_ids[rows, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (ids <= kth_ids)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge each candidate into the top k of the corresponding query in ``rows``."""
        updated_rows = np.unique(rows)
        k = self.best_ids.shape[1]
        rows = np.append(np.repeat(updated_rows, k), rows)
        scores = np.append(self.best_scores[updated_rows], scores)
        ids = np.append(self.best_ids[updated_rows], ids)
        order = np.lexsort((ids, -scores, rows))
        best = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
        self.best_scores[updated_rows], self.best_ids[updated_rows] = (
            scores[best],
            ids[best],
        )


class KdTree:
    """A KD-tree that splits at the median of the widest dimension. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        self.ids, self._points = ids.copy(), points.copy()
        self._first_leaf = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        self._members = {1: slice(0, len(ids))}
        self._low, self._high = np.zeros(
            (2, 2 * self._first_leaf, points.shape[1]), points.dtype
        )
        self._first_id = np.zeros(2 * self._first_leaf, np.int64)
        for node in range(1, 2 * self._first_leaf):
            span = self._members[node]
            self._low[node], self._high[node] = self._points[span].min(
                axis=0
            ), self._points[span].max(axis=0)
            self._first_id[node] = self.ids[span].min()
            if node < self._first_leaf:
                half = (span.stop - span.start) // 2
                order = np.argpartition(
                    self._points[span, np.argmax(self._high[node] - self._low[node])],
                    half,
                )
                self._points[span], self.ids[span] = (
                    self._points[span][order],
                    self.ids[span][order],
                )
                self._members[2 * node] = slice(span.start, span.start + half)
                self._members[2 * node + 1] = slice(span.start + half, span.stop)

    def improve(self, block: QueryBlock) -> int:
        """Search this tree, update the block's top k in place, and return the number of scores computed.

        At each step, every query expands the frontier nodes with the highest bounds, and it finishes once all bounds
        are below its k-th best score. The search starts at one node per step and widens over time, so a query that
        prunes poorly takes a logarithmic number of steps and scores its leaves in large matrix products.
        """
        bound_fn = METRICS[block.metric].bound
        frontier = np.full(
            (len(block.ids), 2 * self._first_leaf), block.nothing, self._points.dtype
        )
        frontier[:, 1] = bound_fn(block.points, self._low[1], self._high[1])
        active = np.arange(len(block.ids))
        n_expanded = 0
        n_scored = 0
        while len(active):
            width = min(1 + n_expanded // _NODES_PER_EXPANSION, self._first_leaf)
            rows = np.repeat(active, width)
            nodes = np.argpartition(frontier[active], -width)[:, -width:].ravel()
            bounds = frontier[rows, nodes]
            frontier[rows, nodes] = block.nothing
            unfinished = (bounds > block.nothing) & (
                bounds >= block.best_scores[rows, -1]
            )
            can_improve = unfinished & block.would_enter(
                rows, bounds, self._first_id[nodes]
            )
            is_internal = can_improve & (nodes < self._first_leaf)
            is_leaf = can_improve & (nodes >= self._first_leaf)
            points = block.points[rows[is_internal]]
            for children in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                frontier[rows[is_internal], children] = bound_fn(
                    points, self._low[children], self._high[children]
                )
            if is_leaf.any():
                n_scored += self._scan(block, rows[is_leaf], nodes[is_leaf])
            active = active[unfinished.reshape(-1, width).any(axis=1)]
            n_expanded = n_expanded + width
        return n_scored

    def _scan(self, block: QueryBlock, rows: np.ndarray, leaves: np.ndarray) -> int:
        score_fn = METRICS[block.metric].scores
        order = np.argsort(leaves)
        rows, leaves = rows[order], leaves[order]
        accepted, n_scored = [], 0
        for start, end in pairwise(find_run_offsets(leaves)):
            query_rows = rows[start:end]
            span = self._members[leaves[start]]
            scores = score_fn(block.points[query_rows], self._points[span])
            ids = self.ids[span]
            query_idx, point_idx = np.divmod(
                np.flatnonzero(scores >= block.best_scores[query_rows, -1:]), len(ids)
            )
            candidates = candidate_rows, candidate_scores, ids = (
                query_rows[query_idx],
                scores[query_idx, point_idx],
                ids[point_idx],
            )
            is_accepted = block.would_enter(candidate_rows, candidate_scores, ids) & (
                block.ids[candidate_rows] != ids
            )
            accepted.append([column[is_accepted] for column in candidates])
            n_scored += scores.size
        block.offer(*map(np.concatenate, zip(*accepted, strict=True)))
        return n_scored
