"""A multiway hyperplane tree (GNAT) for top-k inner product search within a score range.

Based on Brin, "Near Neighbor Search in Large Metric Spaces" (1995). Each row is assigned to the
subtree of its nearest split point, and each split point stores its distance range to every subtree.
An extra coordinate lifts all rows onto a sphere, as in Bachrach et al. (2014). The distance from a
query to a row then decreases as their inner product increases, so a score range maps to an annulus
around the query, and subtrees outside that annulus are pruned. Leaves are scored exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

FANOUT = 16
LEAF_ROWS = 256

# Widen each annulus by this fraction of the sphere's radius to allow for rounding error.
_TOLERANCE = 1e-6
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VectorBatch:
    """The `ids`, `labels` and `vectors` of rows or queries. Vectors store integers as floats."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, index: np.ndarray) -> VectorBatch:
        return VectorBatch(self.ids[index], self.labels[index], self.vectors[index])


@dataclass(frozen=True)
class Sphere:
    """The sphere onto which rows are lifted. Row and query norms must not exceed its radius."""

    squared_radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        extra_coords = np.sqrt(self.squared_radius - _squared_norms(vectors))
        return np.column_stack([vectors, extra_coords])

    def distances(self, points: np.ndarray, lifted: np.ndarray) -> np.ndarray:
        """Return the pairwise distances from `points` to the `lifted` rows.

        `points` are either lifted rows or queries, whose extra coordinate is implicitly zero.
        """
        return self.at_scores(points, points @ lifted[:, : points.shape[1]].T)

    def at_scores(self, points: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert the inner products between `points` and lifted rows to distances."""
        squared_distances = (
            _squared_norms(points)[:, None] + self.squared_radius - 2 * scores
        )
        return np.sqrt(squared_distances.clip(0))


@dataclass(frozen=True)
class SplitPoints:
    """Split `points`, with the `nearest` and `farthest` distance from each to every subtree."""

    sphere: Sphere
    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's score in each subtree.

        By the triangle inequality, each split point bounds the query's distance to a subtree. The
        bounds are intersected and converted to scores for comparison with the query's score range.
        """
        min_dist = np.zeros((len(queries), self.nearest.shape[1]))
        max_dist = np.full_like(min_dist, np.inf)
        split_distances = self.sphere.distances(queries, self.points).T[:, :, None]
        for distance, nearest, farthest in zip(
            split_distances, self.nearest, self.farthest
        ):
            min_dist = np.maximum(
                min_dist, np.maximum(nearest - distance, distance - farthest)
            )
            max_dist = np.minimum(max_dist, distance + farthest)
        eps = _TOLERANCE * math.sqrt(self.sphere.squared_radius)
        offsets = _squared_norms(queries)[:, None] + self.sphere.squared_radius
        return (offsets - (max_dist + eps) ** 2) / 2, (
            offsets - (min_dist - eps).clip(0) ** 2
        ) / 2


def choose_split_points(sphere: Sphere, lifted: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` rows by greedy farthest-point sampling of 3 * `count` candidates."""
    candidates = lifted[np.random.default_rng(0).permutation(len(lifted))[: 3 * count]]
    distances = sphere.distances(candidates, candidates)
    min_distances = np.full(len(candidates), np.inf)
    selected = []
    for _ in range(min(count, len(candidates))):
        selected.append(min_distances.argmax())
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return candidates[selected]


class Search:
    """The running top `k` rows for a batch of queries, by descending score and then by id.

    A row is eligible if its score is in [`low`, `high`], its id differs from the query's, and its
    label equals the query's if and only if `same_label`. Once a query has `k` results, its `low`
    is raised to the k-th best score. `owners` maps each query to its index in `anchors` and
    defaults to the identity mapping. Queries with the same anchor differ only in their score
    ranges, so their inner products are computed once.
    """

    def __init__(
        self,
        anchors: VectorBatch,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
        owners: np.ndarray | None = None,
    ) -> None:
        self._anchors = anchors
        self.low = low.copy()
        self.high = high
        self._owners = np.arange(len(low)) if owners is None else owners
        self._same_label = same_label
        self.scores = np.full((len(low), k), -np.inf)
        self.ids = np.full((len(low), k), _SENTINEL_ID)
        self.pairs_scored = 0

    def vectors_of(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries' vectors, deduplicated by anchor, and each query's index into them."""
        anchor_idx, inverse = np.unique(self._owners[query_idx], return_inverse=True)
        return self._anchors.vectors[anchor_idx], inverse

    def score_leaf(self, leaf: VectorBatch, query_idx: np.ndarray) -> None:
        """Score a leaf and update the top k of the given queries. The leaf must be sorted by id."""
        vectors, inverse = self.vectors_of(query_idx)
        products = vectors @ leaf.vectors.T
        self.pairs_scored += products.size
        meets_threshold = products.max(axis=1)[inverse] >= self.low[query_idx]
        query_idx = query_idx[meets_threshold]
        scores = products[inverse[meets_threshold]]
        eligible = (scores >= self.low[query_idx, None]) & (
            scores <= self.high[query_idx, None]
        )
        any_in_range = eligible.any(axis=1)
        query_idx = query_idx[any_in_range]
        scores = scores[any_in_range]
        eligible = eligible[any_in_range]
        anchor_idx = self._owners[query_idx]
        eligible &= (
            self._anchors.labels[anchor_idx, None] == leaf.labels
        ) == self._same_label
        eligible &= self._anchors.ids[anchor_idx, None] != leaf.ids
        scores[~eligible] = -np.inf
        all_scores = [self.scores[query_idx]]
        all_ids = [self.ids[query_idx]]
        row_idx = np.arange(len(query_idx))
        for _ in range(self.scores.shape[1]):
            best_idx = scores.argmax(axis=1)
            all_scores.append(scores[row_idx, best_idx, None])
            all_ids.append(leaf.ids[best_idx, None])
            scores[row_idx, best_idx] = -np.inf
        all_scores = np.hstack(all_scores)
        all_ids = np.hstack(all_ids)
        top_k = (
            row_idx[:, None],
            np.lexsort((all_ids, -all_scores))[:, : self.scores.shape[1]],
        )
        self.scores[query_idx], self.ids[query_idx] = all_scores[top_k], all_ids[top_k]
        self.low[query_idx] = np.maximum(
            self.low[query_idx], self.scores[query_idx, -1]
        )


@dataclass(frozen=True)
class LeafNode:
    rows: VectorBatch

    def search(self, state: Search, query_idx: np.ndarray) -> None:
        state.score_leaf(self.rows, query_idx)


@dataclass(frozen=True)
class BranchNode:
    split: SplitPoints
    subtrees: list[BranchNode | LeafNode]

    def search(self, state: Search, query_idx: np.ndarray) -> None:
        """Search each query's nearest subtree first, tightening the bound that prunes the rest."""
        vectors, inverse = state.vectors_of(query_idx)
        min_scores, max_scores = (
            bounds[inverse] for bounds in self.split.score_bounds(vectors)
        )
        nearest_subtree = self.split.sphere.distances(
            vectors, self.split.points
        ).argmin(axis=1)[inverse]
        for is_nearest_pass in (True, False):
            for i, subtree in enumerate(self.subtrees):
                should_visit = (nearest_subtree == i) == is_nearest_pass
                should_visit &= min_scores[:, i] <= state.high[query_idx]
                should_visit &= max_scores[:, i] >= state.low[query_idx]
                if should_visit.any():
                    subtree.search(state, query_idx[should_visit])


def build_tree(
    rows: VectorBatch, sphere: Sphere, leaf_rows: int = LEAF_ROWS
) -> BranchNode | LeafNode:
    """Recursively build a tree over `rows`, which must not be empty."""
    num_rows = len(rows.ids)
    if num_rows <= leaf_rows:
        return LeafNode(rows[np.argsort(rows.ids, kind="stable")])
    lifted = sphere.lift(rows.vectors)
    points = choose_split_points(
        sphere, lifted, min(FANOUT, math.ceil(num_rows / leaf_rows))
    )
    distances = sphere.distances(lifted, points)
    assignments = distances.argmin(axis=1)
    largest = np.bincount(assignments).argmax()
    if (assignments == largest).mean() > 0.9:
        # Hyperplanes cannot separate duplicates, so split into equal-sized shells by distance
        # instead. The distance ranges are valid for any assignment.
        assignments[np.argsort(distances[:, largest])] = (
            np.arange(num_rows) * len(points) // num_rows
        )
    non_empty = np.unique(assignments)
    subtree_masks = [assignments == i for i in non_empty]
    subtree_distances = [distances[mask][:, non_empty] for mask in subtree_masks]
    nearest = np.column_stack([dists.min(axis=0) for dists in subtree_distances])
    farthest = np.column_stack([dists.max(axis=0) for dists in subtree_distances])
    subtrees = [build_tree(rows[mask], sphere, leaf_rows) for mask in subtree_masks]
    return BranchNode(
        SplitPoints(sphere, points[non_empty], nearest, farthest), subtrees
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
