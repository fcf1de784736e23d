"""Approximate maximum inner product search using Gaussian random projections (based on Sun et al., "SRS", VLDB 2014).

Vectors are scaled into the unit ball and augmented with one coordinate to lie on the unit sphere, so that a larger
inner product means a smaller distance. Gaussian projections are 2-stable: a projected squared distance is the true one
times a chi-square variable. The search terminates early once the current projected squared distance, divided by the
true squared distance of the k-th best candidate, exceeds a quantile of that variable. At that point, each better
vector has been visited with the corresponding probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foliograph.llm.kdtree import KdTree, box_distances, chi_square_quantile

LEAF_SIZE = 256
# Conservative bound on floating-point differences caused by summation order, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-12


class Projection(NamedTuple):
    """A low-dimensional random projection and the chi-square quantile used for early termination."""

    matrix: np.ndarray
    max_norm: float
    quantile: float

    @classmethod
    def draw(
        cls,
        n_dims: int,
        max_norm: float,
        n_projections: int,
        confidence: float,
        seed: int,
    ) -> Projection:
        """Sample a random projection for vectors with the given dimensionality and maximum norm."""
        if n_projections < 2 or n_projections % 2 or not 0 < confidence < 1:
            raise ValueError(
                "n_projections must be even and positive, and confidence between 0 and 1."
            )
        matrix = np.random.default_rng(seed).standard_normal(
            (n_dims + 1, n_projections)
        )
        return cls(matrix, max_norm, chi_square_quantile(confidence, n_projections))

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, augment and project indexed vectors."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return scaled @ self.matrix[:-1] + extra_coord * self.matrix[-1]

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reach(self, query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the projected squared distance beyond which each query terminates, given its k-th best score."""
        return self.quantile * (
            2 - 2 * scores / (query_norms * self.max_norm) + _ROUNDING_TOLERANCE
        )


class LeafSearch:
    """Top-k search of one shard for a batch of queries, with per-query minimum scores given by `min_scores`."""

    def __init__(
        self,
        projection: Projection,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self.projection = projection
        self.query_ids = query_ids
        self.queries = queries
        self.norms = np.linalg.norm(queries, axis=1)
        self.floors = min_scores.copy()
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)
        self.n_verified = 0

    def run(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the shard and return (query_id, vec_id, score) arrays.

        Each query scans the leaves of a kd-tree in order of projected distance, until the next leaf meets the
        termination condition. Queries advance together in rounds that double in size, so that those visiting the
        same leaf share one matrix multiplication.
        """
        points = self.projection.of_vectors(vectors)
        leaves = _partition_into_leaves(points, ids)
        leaf_bounds = (
            np.array([agg_fn(points[rows], axis=0) for rows in leaves])
            for agg_fn in (np.min, np.max)
        )
        distances = box_distances(
            self.projection.of_queries(self.queries), *leaf_bounds
        )
        visit_rounds = np.log2(
            distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
        ).astype(int)
        for round_idx in range(len(leaves).bit_length()):
            for leaf, rows in enumerate(leaves):
                active = np.flatnonzero(visit_rounds[:, leaf] == round_idx)
                stopped = distances[active, leaf] > self.projection.reach(
                    self.norms[active], self.floors[active]
                )
                if not stopped.all():
                    self._verify(active[~stopped], ids[rows], vectors[rows])
        query_idx, rank_idx = np.nonzero(self.scores > -np.inf)
        return (
            self.query_ids[query_idx],
            self.found[query_idx, rank_idx],
            self.scores[query_idx, rank_idx],
        )

    def _verify(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        k = self.scores.shape[1]
        products = self.queries[active] @ vectors.T
        self.n_verified += products.size
        thresholds = self.floors[active]
        if len(ids) > k and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(products, -k - 1, axis=1)[:, -k - 1]
            )
        thresholds = (
            thresholds
            - _ROUNDING_TOLERANCE * self.norms[active] * self.projection.max_norm
        )
        query_idx, vector_idx = np.nonzero(
            (products >= thresholds[:, None]) & (ids != self.query_ids[active, None])
        )
        if not len(query_idx):
            return
        # Rescore candidates in a fixed summation order, so that identical vectors tie exactly wherever they are stored.
        exact_scores = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(
            self.queries[active].T, vectors.T, strict=True
        ):
            exact_scores += query_coords[query_idx] * vector_coords[vector_idx]
        updated = active[np.unique(query_idx)]
        candidate_query_idx = np.concatenate([updated.repeat(k), active[query_idx]])
        scores = np.concatenate([self.scores[updated].ravel(), exact_scores])
        candidate_ids = np.concatenate([self.found[updated].ravel(), ids[vector_idx]])
        order = np.lexsort((candidate_ids, -scores, candidate_query_idx))
        top_k = order[
            candidate_query_idx[order].searchsorted(updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.found[updated] = scores[top_k], candidate_ids[top_k]
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )


def _partition_into_leaves(points: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of each leaf. Leaves oversized by duplicate points are split in ascending id order."""
    leaf_ids = KdTree.fit(points, -(-len(points) // LEAF_SIZE)).leaf_of(points)
    order = np.lexsort((ids, leaf_ids))
    groups = np.split(order, np.flatnonzero(np.diff(leaf_ids[order])) + 1)
    return [
        rows[start : start + LEAF_SIZE]
        for rows in groups
        for start in range(0, len(rows), LEAF_SIZE)
    ]
