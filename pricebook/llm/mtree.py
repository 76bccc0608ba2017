"""M-tree index for maximum inner product search over one shard of integer vectors.

See Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in Metric Spaces" (1997).
The inner product is not a metric, so vectors are augmented with one dimension that gives them all the same norm L, and
queries are padded with 0. Then distance^2 = |query|^2 + L^2 - 2 * product, so the nearest neighbors have the highest
inner products.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEAF_CAPACITY = 128
ROUTING_CAPACITY = 16
QUERIES_PER_QUEUE = 1_024

_LONG = np.iinfo(np.int64)
# Sentinel below every valid score; inner products are clipped to at least NO_SCORE + 1.
NO_SCORE = _LONG.min
# Pruning tolerance, relative to the vector norms. Scores are exact, but distances have rounding error.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Each target is a row id in a leaf, or else the child page covered by the entry's radius."""

    is_leaf: bool
    common_length: float
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> list[Page]:
    """Bulk-load a balanced tree and return its pages, with the root last."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    max_norm = float(np.sqrt(squared_norms.max()))
    pages: list[Page] = []

    def build_subtree(indices: np.ndarray, capacity: int, parent: int | None) -> int:
        if capacity == LEAF_CAPACITY:
            entries, targets, radii = indices, ids[indices], np.zeros(len(indices))
        else:
            groups = _partition_by_pivots(points, indices, capacity // ROUTING_CAPACITY)
            entries = [
                group[_distances(points[group], points[group].mean(axis=0)).argmin()]
                for group in groups
            ]
            radii = [
                _distances(points[group], points[entry]).max()
                for group, entry in zip(groups, entries)
            ]
            targets = [
                build_subtree(group, capacity // ROUTING_CAPACITY, entry)
                for group, entry in zip(groups, entries)
            ]
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else _distances(points[entries], points[parent])
        )
        is_leaf = capacity == LEAF_CAPACITY
        pages.append(
            Page(
                is_leaf,
                max_norm,
                np.array(targets),
                vectors[entries],
                np.array(radii),
                parent_distances,
            )
        )
        return len(pages) - 1

    root_capacity = LEAF_CAPACITY
    while root_capacity < len(ids):
        root_capacity *= ROUTING_CAPACITY
    build_subtree(np.arange(len(ids)), root_capacity, None)
    return pages


def group_similar_queries(
    queries: np.ndarray, max_size: int = QUERIES_PER_QUEUE
) -> list[np.ndarray]:
    """Group query indices by direction, at most ``max_size`` per group, since similar queries visit the same pages."""
    directions = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
    return _partition_by_pivots(directions, np.arange(len(queries)), max_size)


class BestFirstSearch:
    """Best-first search for a batch of queries that share one priority queue, so each page is read at most once.

    Only scores above a query's ``score_threshold`` are returned, which allows pruning from the first page.
    ``products`` counts the inner products computed.
    """

    def __init__(
        self,
        pages: Sequence[Page],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        score_threshold: np.ndarray | int = NO_SCORE,
    ):
        self.products = 0
        self._pages = pages
        self._query_ids = query_ids
        self._queries = queries
        self._squares = (
            np.square(queries, dtype=float).sum(axis=1) + pages[-1].common_length ** 2
        )
        self._to_beat = np.full(len(queries), score_threshold)[:, None]
        self._scores = self._to_beat.repeat(k, axis=1)
        self._ids = np.full((len(queries), k), _LONG.max)
        self._reach = np.full(len(queries), np.inf)
        self._narrow(np.arange(len(queries)))

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k query ids, row ids and scores, excluding self-matches and breaking ties by lowest row id."""
        zeros = np.zeros(len(self._queries))
        queue = [
            (0.0, len(self._pages) - 1, np.arange(len(self._queries)), zeros, zeros)
        ]
        while queue:
            _, page_idx, query_idx, parent_dists, page_bounds = heapq.heappop(queue)
            page = self._pages[page_idx]
            in_radius = page_bounds <= self._reach[query_idx]
            query_idx = query_idx[in_radius]
            parent_dists = parent_dists[in_radius]
            # Apply the triangle inequality to the stored distances to prune entries before computing inner products.
            is_candidate = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
                <= self._reach[query_idx, None]
            )
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(query_idx):
                continue
            self.products += len(query_idx) * len(entries)
            if page.is_leaf:
                self._keep_best(query_idx, page.targets[entries], page.vectors[entries])
                continue
            products = (
                page.vectors[entries].astype(float)
                @ self._queries[query_idx].astype(float).T
            )
            for entry, distances in zip(entries, self._distance(query_idx, products)):
                lower_bounds = distances - page.radii[entry]
                heapq.heappush(
                    queue,
                    (
                        lower_bounds.min(),
                        page.targets[entry],
                        query_idx,
                        distances,
                        lower_bounds,
                    ),
                )
        is_match = self._scores > self._to_beat
        return (
            self._query_ids[np.nonzero(is_match)[0]],
            self._ids[is_match],
            self._scores[is_match],
        )

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = _exact_inner_products(self._queries[query_idx], vectors)
        scores[self._query_ids[query_idx, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = np.hstack([self._scores[query_idx], scores[can_improve]])
        ids = np.hstack(
            [self._ids[query_idx], np.broadcast_to(ids, (len(query_idx), len(ids)))]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self._scores.shape[1]]
        self._scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self._narrow(query_idx)

    def _narrow(self, query_idx: np.ndarray) -> None:
        bounded_idx = query_idx[self._scores[query_idx, -1] > NO_SCORE]
        self._reach[bounded_idx] = self._distance(
            bounded_idx, self._scores[bounded_idx, -1]
        ) + _TOLERANCE * np.sqrt(self._squares[bounded_idx])

    def _distance(self, query_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_idx] - 2.0 * products, 0))


def _partition_by_pivots(
    points: np.ndarray, indices: np.ndarray, max_size: int
) -> list[np.ndarray]:
    """Recursively bisect ``indices`` between two distant pivots until each group has at most ``max_size`` points."""
    if len(indices) <= max_size:
        return [indices]
    subset = points[indices]
    left_pivot = subset[_distances(subset, subset[0]).argmax()]
    right_pivot = subset[_distances(subset, left_pivot).argmax()]
    ordered = indices[np.argsort(subset @ (right_pivot - left_pivot), kind="stable")]
    split = -(-len(indices) // max_size) // 2 * max_size
    return _partition_by_pivots(
        points, ordered[:split], max_size
    ) + _partition_by_pivots(points, ordered[split:], max_size)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products with doubles where exact (below 2**53), otherwise with Python ints clipped to int64."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-_LONG.max, _LONG.max)
        .astype(np.int64)
    )
