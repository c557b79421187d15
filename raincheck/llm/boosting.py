"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its `feature` value exceeds `threshold`. Nodes that do not split have an
    infinite threshold. `leaf` and `bias` are log-odds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized over rows and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                features[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return _logistic(
            self.bias + self.leaf[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Fit trees with logistic loss on labels in [0, 1]. With no rows, the model predicts 0.5."""
    num_leaves = 2**params.depth
    model = BoostedTrees(
        feature=np.zeros((params.trees, num_leaves - 1), np.int64),
        threshold=np.full((params.trees, num_leaves - 1), np.inf),
        leaf=np.zeros((params.trees, num_leaves)),
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(labels):
        return model
    edges = np.array([_bin_edges(column, params.bins) for column in features.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    rows = np.arange(len(labels))
    margin = np.full(len(labels), model.bias)
    for tree in range(params.trees):
        probability = _logistic(margin)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            num_nodes = 2**level
            feature, split_bin = _best_splits(
                binned, node, num_nodes, gradient, hessian, params
            )
            model.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        leaf_hessian = np.bincount(node, hessian, num_leaves) + params.l2
        model.leaf[tree] = (
            -params.learning_rate
            * np.bincount(node, gradient, num_leaves)
            / leaf_hessian
        )
        margin += model.leaf[tree, node]
    return model


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between observed values. The last is infinite."""
    distinct = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left for each node in a level."""
    histogram_indices = binned + node * params.bins

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = np.array(
            [
                np.bincount(indices, weights, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        return (
            sums.reshape(len(histogram_indices), num_nodes, params.bins)
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )

    def score(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + params.l2)

    left_g = cumulative_histogram(gradient)
    left_h = cumulative_histogram(hessian)
    total_g = left_g[..., -1:]
    total_h = left_h[..., -1:]
    gain = (
        score(left_g, left_h)
        + score(total_g - left_g, total_h - left_h)
        - score(total_g, total_h)
    )
    gain = gain.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, params.bins - 1)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
