"""An array-backed balanced kd-tree, with distance and statistics helpers for searching it."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """A kd-tree where node i routes points above `cuts[i]` on `axes[i]` to node 2i + 2 and the rest to node 2i + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_leaves: int) -> KdTree:
        """Build a tree with at least `n_leaves` leaves by splitting at the median of the highest-variance axis."""
        n_splits = 2 ** (n_leaves - 1).bit_length() - 1
        axes = np.zeros(n_splits, np.intp)
        cuts = np.zeros(n_splits)
        partitions = {0: points}
        for node in range(n_splits):
            partition = partitions.pop(node)
            if len(partition):
                axes[node] = partition.var(axis=0).argmax()
                cuts[node] = np.median(partition[:, axes[node]])
            right_mask = partition[:, axes[node]] > cuts[node]
            partitions[2 * node + 1], partitions[2 * node + 2] = (
                partition[~right_mask],
                partition[right_mask],
            )
        return cls(axes, cuts)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), np.intp)
        rows = np.arange(len(points))
        for _ in range(len(self.cuts).bit_length()):
            node = 2 * node + 1 + (points[rows, self.axes[node]] > self.cuts[node])
        return node - len(self.cuts)

    def leaf_boxes(self, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of the leaf bounding boxes, which partition the whole space."""
        lows, highs = (
            np.full((2 * len(self.cuts) + 1, n_dims), bound)
            for bound in (-np.inf, np.inf)
        )
        for node, (axis, cut) in enumerate(zip(self.axes, self.cuts, strict=True)):
            left, right = 2 * node + 1, 2 * node + 2
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = cut
        return lows[len(self.cuts) :], highs[len(self.cuts) :]


def box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every box."""
    squared_distances = np.zeros((len(points), len(lows)))
    for coords, low, high in zip(points.T[:, :, None], lows.T, highs.T, strict=True):
        squared_distances += (coords - coords.clip(low, high)) ** 2
    return squared_distances


def chi_square_quantile(probability: float, n_dims: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection. The degrees of freedom, `n_dims`, must be even."""

    def cdf(value: float) -> float:
        return 1 - math.exp(-value / 2) * sum(
            (value / 2) ** i / math.factorial(i) for i in range(n_dims // 2)
        )

    low, high = 0.0, 100.0 + 4 * n_dims
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high
