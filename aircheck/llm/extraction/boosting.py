"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a given depth use the same split. Leaf indices therefore take only a few
vectorized comparisons, which makes it cheap to score millions of rows within a task.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 24
_L2_REGULARIZATION = 3.0
_FEATURE_FRACTION = 0.4
_EASY_ROW_SAMPLE_RATE = 0.05


class BoostedTrees(NamedTuple):
    """An ensemble of oblivious trees.

    ``tested`` and ``bounds`` hold the split feature and threshold per tree and level. ``leaves`` holds the log-odds
    contribution per tree and leaf.
    """

    tested: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample in a matrix of shape ``(n_features, n_samples)``."""
        scores = np.zeros(features.shape[1])
        for split_features, thresholds, leaf_values in zip(*self):
            scores += leaf_values[
                _compute_leaf_indices(features, split_features, thresholds)
            ]
        return scores


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble by histogram-based Newton boosting on the logistic loss. ``depth`` must be at most 8.

    Split search uses gradient-based sampling: it favors poorly predicted rows and reweights by inverse sampling
    probability. Leaf values are fitted on all rows.
    """
    rng = np.random.default_rng(0)
    bin_edges = [
        np.unique(
            np.quantile(row, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower")
        )
        for row in features
    ]
    binned = np.array(
        [
            np.searchsorted(edges, row).astype(np.uint8)
            for edges, row in zip(bin_edges, features)
        ]
    )
    splits_shape = trees, depth
    model = BoostedTrees(
        np.zeros(splits_shape, int),
        np.zeros(splits_shape, np.float32),
        np.zeros((trees, 2**depth)),
    )
    scores = np.zeros(len(labels))
    for split_features, thresholds, leaf_values in zip(*model):
        probs = 1 / (1 + np.exp(-scores))
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_rates = np.clip(np.abs(residuals), _EASY_ROW_SAMPLE_RATE, 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_rates)
        sample, weighted_stats = binned[:, rows], (
            residuals[rows] / sample_rates[rows],
            hessians[rows] / sample_rates[rows],
        )
        leaf_indices = np.zeros(len(rows), np.int64)
        for level in range(depth):
            candidate_features = rng.permutation(len(features))[
                : max(1, int(_FEATURE_FRACTION * len(features)))
            ]
            gains = np.array(
                [
                    _compute_split_gains(
                        leaf_indices * _NUM_BINS + sample[candidate],
                        2**level,
                        *weighted_stats
                    )
                    for candidate in candidate_features
                ]
            )
            best_idx, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            feature = candidate_features[best_idx]
            split_features[level], thresholds[level] = feature, (
                bin_edges[feature][split_bin]
                if split_bin < len(bin_edges[feature])
                else np.inf
            )
            leaf_indices = 2 * leaf_indices + (sample[feature] > split_bin)
        leaf_indices = _compute_leaf_indices(features, split_features, thresholds)
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, values, len(leaf_values))
            for values in (residuals, hessians)
        )
        leaf_values[:] = (
            learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        scores += leaf_values[leaf_indices]
    return model


def _compute_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(features.shape[1], np.uint8)
    for feature, threshold in zip(split_features, thresholds):
        leaf_indices += leaf_indices + (features[feature] > threshold)
    return leaf_indices


def _compute_split_gains(
    histogram_indices: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the loss reduction from splitting all leaves after each bin, up to a constant."""
    cum_residuals, cum_hessians = (
        np.bincount(histogram_indices, values, num_leaves * _NUM_BINS)
        .reshape(num_leaves, -1)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = cum_residuals**2 / (cum_hessians + _L2_REGULARIZATION)
    right_gain = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + _L2_REGULARIZATION
    )
    return (left_gain + right_gain).sum(axis=0)
