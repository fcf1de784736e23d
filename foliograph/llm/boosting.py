"""Gradient-boosted decision trees for binary classification, small enough to serialize with every task.

The trees are oblivious: all nodes at a level share the same split. A row's leaf index is just one comparison bit per
level, so a task can score DOM nodes locally after parsing its pages, without creating a Spark row per node.
"""

from typing import NamedTuple

import numpy as np

_N_BINS = 32


class Tree(NamedTuple):
    """An oblivious decision tree. Level i tests whether feature `features[i]` exceeds `thresholds[i]`."""

    features: list[int]
    thresholds: list[float]
    leaves: np.ndarray

    def values(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample in a matrix of shape (n_features, n_samples)."""
        leaf_idx = np.zeros(feature_matrix.shape[1], np.uint16)
        for feature, threshold in zip(self.features, self.thresholds, strict=True):
            leaf_idx += leaf_idx + (feature_matrix[feature] > threshold)
        return self.leaves.take(leaf_idx)


def log_odds(trees: list[Tree], feature_matrix: np.ndarray) -> np.ndarray:
    """Return the log odds of class 1 for each sample in a matrix of shape (n_features, n_samples)."""
    return sum(
        (tree.values(feature_matrix) for tree in trees),
        np.zeros(feature_matrix.shape[1]),
    )


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
    samples_per_tree: int = 3_000,
    seed: int = 1,
) -> list[Tree]:
    """Fit trees by Newton boosting on the log loss, with histogram-based split finding.

    Each tree uses a random half of the features. Samples are drawn by gradient magnitude and weighted by inverse
    probability to correct the sampling bias, so later trees focus on the samples that are still poorly predicted.
    """
    if not len(labels):
        return []
    rng = np.random.default_rng(seed)
    edges = [_bin_edges(values) for values in feature_matrix]
    bins = np.array(
        [
            edge.searchsorted(values)
            for edge, values in zip(edges, feature_matrix, strict=True)
        ],
        np.uint8,
    )
    trees, scores = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = 0.5 + 0.5 * np.tanh(scores / 2)
        gradient = labels - probs
        hessian = probs * (1 - probs)
        importance = np.abs(gradient) + np.abs(gradient).mean() + 1e-12
        sampling_probs = np.minimum(1, samples_per_tree * importance / importance.sum())
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_subset = rng.permutation(len(feature_matrix))[
            : (len(feature_matrix) + 1) // 2
        ]
        splits, leaves = _grow_tree(
            bins[feature_subset][:, sample_idx],
            (gradient / sampling_probs)[sample_idx],
            (hessian / sampling_probs)[sample_idx],
            depth,
        )
        features = [int(feature_subset[feature]) for feature, _ in splits]
        trees.append(
            Tree(
                features,
                [
                    edges[feature_subset[feature]][split_bin]
                    for feature, split_bin in splits
                ],
                learning_rate * leaves,
            )
        )
        scores += trees[-1].values(feature_matrix)
    return trees


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges from the minimum to the maximum. Edge i is the inclusive upper bound of bin i."""
    return np.sort(values)[np.linspace(0, len(values) - 1, _N_BINS).astype(int)]


def _grow_tree(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    l2: float = 1.0,
):
    """Return the best (feature, bin) split for each level and the Newton step for each leaf."""
    n_features = len(bins)
    feature_bin_idx = bins + _N_BINS * np.arange(n_features)[:, None]
    weights = [np.tile(values, n_features) for values in (gradient, hessian)]
    splits = []
    leaf_idx = np.zeros(len(gradient), np.intp)
    for level in range(depth):
        shape = (2**level, n_features, _N_BINS)
        histogram_idx = (feature_bin_idx + leaf_idx * n_features * _N_BINS).ravel()
        g, h = (
            np.bincount(histogram_idx, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in weights
        )
        gain = g**2 / (h + l2) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + l2)
        feature, split_bin = divmod(int(gain.sum(axis=0).argmax()), _N_BINS)
        splits.append((feature, split_bin))
        leaf_idx = 2 * leaf_idx + (bins[feature] > split_bin)
    return splits, np.bincount(leaf_idx, gradient, 2**depth) / (
        np.bincount(leaf_idx, hessian, 2**depth) + l2
    )
