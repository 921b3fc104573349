"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in heap order: the children of node ``i`` are ``2i + 1`` and ``2i + 2``. This lets
traversal be vectorised across rows and trees, one level per step, with no Python loop over either.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_BINS = 64
# Added to each leaf's Hessian sum, which shrinks the values of leaves with few rows.
_L2_PENALTY = 1.0
_BATCH_ROWS = 2048


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one array row per tree. A sample goes right if its feature exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of a feature matrix."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        margins = np.empty(len(rows))
        for start in range(0, len(rows), _BATCH_ROWS):
            batch = rows[start : start + _BATCH_ROWS]
            nodes = np.zeros((len(batch), num_trees), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, nodes], axis=1
                )
                nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
            margins[start : start + len(batch)] = self.prior + self.leaves[
                tree_ids, nodes - num_internal_nodes
            ].sum(axis=1)
        return margins

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each row of a feature matrix."""
        return sigmoid(self.margins(rows))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float = 0.2,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Fit trees using Newton steps on the logistic loss. Labels are in [0, 1]. With no rows, the model predicts 0.5.

    Each tree uses a random ``feature_share`` of the features. When many features fit a small training set equally well,
    this subsampling makes the ensemble use all of them instead of always choosing the first.
    """
    features = np.zeros((trees, 2**depth - 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((trees, 2**depth))
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(rows):
        return BoostedTrees(features, thresholds, leaves, prior)

    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, rows.T)
        ],
        np.uint8,
    )
    margins = np.full(len(rows), prior)
    row_indices = np.arange(len(rows))
    rng = np.random.default_rng(0)
    for tree in range(trees):
        sampled_features = rng.permutation(len(bins))[
            : math.ceil(feature_share * len(bins))
        ]
        predictions = sigmoid(margins)
        residuals = labels - predictions
        hessians = predictions * (1 - predictions)
        nodes = np.zeros(len(rows), np.intp)
        for width in (2**level for level in range(depth)):
            best_features, split_bins = _find_best_splits(
                bins[sampled_features], nodes, width, residuals, hessians
            )
            features[tree, width - 1 : 2 * width - 1] = split_features = (
                sampled_features[best_features]
            )
            thresholds[tree, width - 1 : 2 * width - 1] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[split_features[nodes], row_indices] > split_bins[nodes]
            )
        leaves[tree] = (
            rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY)
        )
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves, prior)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute a feature's upper bin edges. Half are quantiles, and half are evenly spaced to cover gaps in the data."""
    fractions = np.linspace(0, 1, _BINS // 2 + 1)
    uniform_edges = values.min() + fractions[1:-1] * np.ptp(values)
    return np.sort(
        np.concatenate([np.quantile(values, fractions[:-1]), uniform_edges, [np.inf]])
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and the left child's last bin for each node in a level. The final bin means no split."""
    histograms = np.empty((2, width, len(bins), _BINS))
    for feature, feature_bins in enumerate(bins):
        flat_indices = nodes * _BINS + feature_bins
        for histogram, weights in zip(histograms, (residuals, hessians)):
            histogram[:, feature] = np.bincount(
                flat_indices, weights, width * _BINS
            ).reshape(width, _BINS)
    left_sums = histograms.cumsum(axis=3)
    gains = sum(
        residual**2 / (hessian + _L2_PENALTY)
        for residual, hessian in (left_sums, left_sums[..., -1:] - left_sums)
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), _BINS)
