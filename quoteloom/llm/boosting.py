"""Gradient-boosted trees and isotonic calibration, for a training sample that fits in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quoteloom.llm.attention import sigmoid
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TREES, _DEPTH, _BINS = 40, 3, 128
_LEARNING_RATE, _LEAF_PENALTY = 0.25, 1.0

# A split must reduce the log loss by about half this value.
_MIN_SPLIT_GAIN = 3.0

# Break ties in favour of the split with the widest gap around its threshold.
_TIE_BREAK = 1e-6


class Tree(NamedTuple):
    """A complete binary tree in which node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(samples))
        nodes = np.zeros(len(samples), np.int64)
        for _ in range(_DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (samples[row_indices, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


class BoostedTrees(NamedTuple):
    """A binary classifier made up of base log odds and an additive tree ensemble."""

    base: float
    trees: list[Tree]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        base_margins = np.full(len(samples), self.base)
        return sigmoid(
            sum((tree.predict(samples) for tree in self.trees), base_margins)
        )


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear map from predicted to observed probabilities."""

    predicted: np.ndarray
    observed: np.ndarray

    def apply(self, probs: np.ndarray) -> np.ndarray:
        return np.interp(probs, self.predicted, self.observed)


def fit_boosted_trees(samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit each tree as a Newton step on the log loss. With no samples, the model predicts 0.5."""
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return BoostedTrees(base_log_odds, [])
    bin_edges, relative_gaps = np.stack(
        [_candidate_thresholds(column) for column in samples.T], axis=1
    )
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), base_log_odds)
    trees = []
    for _ in range(_TREES):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                bins, bin_edges, relative_gaps, labels - probs, probs * (1 - probs)
            )
        )
        margins += trees[-1].predict(samples)
    return BoostedTrees(base_log_odds, trees)


def fit_calibration(probs: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    The curve interpolates between pool centroids and is anchored at (0, 0) and (1, 1), so empty
    input gives the identity mapping.
    """
    unique_probs, inverse = np.unique(probs, return_inverse=True)
    counts = np.bincount(inverse)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, unique_probs * counts, np.bincount(inverse, labels)]
    ):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    points = np.array([(0, 0), *(pool[1:] / pool[0] for pool in pools), (1, 1)])
    return Calibration(*points.T)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return a feature's split thresholds and the gap around each as a fraction of its range.

    Half are evenly spaced over the distinct values and half lie in the widest gaps. The last
    threshold is infinite, so it assigns every sample to the left child.
    """
    values = np.unique(column)
    gaps = np.diff(values, append=np.inf)
    uniform_indices = np.linspace(0, len(gaps) - 1, _BINS // 2).round().astype(int)
    widest_gap_indices = np.resize(np.argsort(-gaps, kind="stable"), _BINS // 2)
    indices = np.sort(np.concatenate([uniform_indices, widest_gap_indices]))
    return np.stack([values + gaps / 2, np.minimum(gaps / (np.ptp(values) or 1), 1)])[
        :, indices
    ]


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    relative_gaps: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Tree:
    """Grow a tree level by level from histograms of residuals (negative gradients) and Hessians."""
    nodes, features, thresholds = np.zeros(len(residuals), np.int64), [], []
    for level in range(_DEPTH):
        hist_indices, n_nodes = nodes * _BINS + bins, 2**level
        resid_sums, hess_sums = (
            _cumulative_histogram(hist_indices, values, n_nodes)
            for values in (residuals, hessians)
        )
        scores = resid_sums**2 / (hess_sums + _LEAF_PENALTY)
        scores += (resid_sums[..., -1:] - resid_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + _LEAF_PENALTY
        )
        scores += _TIE_BREAK * relative_gaps
        scores[..., -1] += _MIN_SPLIT_GAIN
        best_feature, best_bin = np.divmod(
            scores.reshape(n_nodes, -1).argmax(axis=1), _BINS
        )
        features.append(best_feature)
        thresholds.append(bin_edges[best_feature, best_bin])
        nodes = 2 * nodes + (
            bins[best_feature[nodes], np.arange(len(nodes))] > best_bin[nodes]
        )
    resid_sums, hess_sums = (
        np.bincount(nodes, values, 2**_DEPTH) for values in (residuals, hessians)
    )
    leaves = _LEARNING_RATE * resid_sums / (hess_sums + _LEAF_PENALTY)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


def _cumulative_histogram(
    hist_indices: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the cumulative sum of ``values`` over bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(indices, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
        for indices in hist_indices
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)
