"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for tree count, depth, binning, learning rate and L2 regularisation."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    penalty: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored consecutively in flat arrays.

    Within a tree, node n has children 2n + 1 and 2n + 2. An unsplit node has an infinite
    threshold, so every row takes exactly ``depth`` steps.
    """

    depth: int
    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, vectorised over all rows and trees."""
        roots = np.arange(0, len(self.value), _count_nodes(self.depth))
        node = np.zeros((len(features), len(roots)), np.intp)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.feature[roots + node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[roots + node])
        return _sigmoid(self.prior + self.value[roots + node].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> TreeEnsemble:
    """Fit an ensemble by minimising logistic loss. With no training rows, it predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, params.bins) for column in features.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    log_odds = np.full(len(labels), prior)
    trees = []
    for _ in range(params.trees):
        probs = _sigmoid(log_odds)
        grad_hess = np.array([probs - labels, probs * (1 - probs)])
        feature, last_left_bin, leaf = _grow_tree(binned, grad_hess, params)
        gradient, hessian = (
            np.bincount(leaf, weights, len(feature)) for weights in grad_hess
        )
        value = -params.learning_rate * gradient / (hessian + params.penalty)
        log_odds += value[leaf]
        trees.append((feature, edges[feature, last_left_bin], value))
    return TreeEnsemble(params.depth, prior, *map(np.concatenate, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return each bin's upper edge: the midpoint of a quantile and the next value, or infinity."""
    if not len(values):
        return np.full(bins, np.inf)
    quantiles = np.quantile(values, np.arange(1, bins + 1) / bins, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _grow_tree(
    binned: np.ndarray, grad_hess: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return each node's split feature and last left bin, and each row's leaf."""
    bins = params.bins
    rows = np.arange(binned.shape[1])
    feature = np.zeros(_count_nodes(params.depth), np.intp)
    last_left_bin = np.full_like(feature, bins - 1)
    node = np.zeros_like(rows)

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.penalty)

    for level in range(params.depth):
        first, width = 2**level - 1, 2**level
        slots = (node - first) * bins + binned
        histograms = [
            [np.bincount(slot, w, width * bins) for slot in slots] for w in grad_hess
        ]
        left = np.reshape(histograms, (2, len(binned), width, bins)).cumsum(axis=-1)
        total = left[..., -1:]
        gain = (
            (score(left) + score(total - left) - score(total))
            .swapaxes(0, 1)
            .reshape(width, -1)
        )
        split = np.flatnonzero(gain.max(axis=1) > 0)
        feature[first + split], last_left_bin[first + split] = divmod(
            gain[split].argmax(1), bins
        )
        node = 2 * node + 1 + (binned[feature[node], rows] > last_left_bin[node])
    return feature, last_left_bin, node


def _count_nodes(depth: int) -> int:
    return 2 ** (depth + 1) - 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
