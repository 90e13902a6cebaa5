"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    min_leaf_rows: int = 5
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order, one per array row: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right when its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over rows and trees, one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row, self.features[tree, node]] > self.thresholds[tree, node])
            )
        return _sigmoid(
            self.base + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def grow_forest(rows: np.ndarray, labels: np.ndarray, params: BoostingParams) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no training rows, the model always predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.int64),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(rows):
        return forest
    edges = np.array([_bin_edges(column) for column in rows.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ],
        np.uint8,
    )
    margins = np.full(len(rows), forest.base)
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node = np.zeros(len(rows), np.int64)
        for level in range(params.depth):
            feature, last_left_bin = _best_splits(
                binned, node, 2**level, gradients, hessians, params
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_nodes], forest.thresholds[tree, level_nodes] = (
                feature,
                edges[feature, last_left_bin],
            )
            node = 2 * node + (
                binned[feature[node], np.arange(len(rows))] > last_left_bin[node]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node, values, num_internal_nodes + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        )
        margins += forest.leaves[tree, node]
    return forest


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent values. The last edge is infinite."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, BINS + 1) / BINS, method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left bin for each node in a level. With no gain, all bins go left."""
    histograms = np.empty((3, num_nodes, len(binned), BINS))
    for feature, bins in enumerate(binned):
        flat_idx = node * BINS + bins
        for stat_idx, weights in enumerate((gradients, hessians, None)):
            histograms[stat_idx, :, feature] = np.bincount(
                flat_idx, weights, num_nodes * BINS
            ).reshape(num_nodes, BINS)
    left = histograms.cumsum(axis=3)
    total = left[..., -1:]
    right = total - left

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.l2)

    has_min_rows = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        has_min_rows, leaf_score(left) + leaf_score(right) - leaf_score(total), 0
    ).reshape(num_nodes, -1)
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), BINS)
    return feature, np.where(gains.max(axis=1) > 1e-9, last_left_bin, BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
