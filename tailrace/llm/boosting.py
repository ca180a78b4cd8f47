"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown level by level on histograms of a bounded sample. A split on a constrained feature
must order its child values in the required direction, and their midpoint bounds both subtrees, so
the whole model is monotonic in that feature. Trees are stored in flat arrays, with the children of
node `n` at `2n + 1` and `2n + 2`, and prediction is vectorised across rows and trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and regularisation."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    ridge: float = 1.0
    feature_share: float = 0.7
    seed: int = 0


class Forest(NamedTuple):
    """Tree ensemble stored as (trees, nodes) arrays. Rows above a split's threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    prior: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        n_trees, n_nodes = self.values.shape
        roots = np.arange(n_trees) * n_nodes
        node_ids = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_nodes.bit_length() - 1):
            feature_values = np.take_along_axis(
                rows, self.features.take(roots + node_ids), axis=1
            )
            node_ids = (
                2 * node_ids
                + 1
                + (feature_values > self.thresholds.take(roots + node_ids))
            )
        return self.prior + self.values.take(roots + node_ids).sum(axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _sigmoid(self.margins(rows))


class _Node(NamedTuple):
    members: np.ndarray
    value: float
    floor: float
    ceiling: float


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit the ensemble by minimising logistic loss. With no training rows, it always predicts 0.5.

    `constraints` has one monotonic constraint per feature: 1 for non-decreasing, -1 for
    non-increasing, and 0 for unconstrained.
    """
    shape = (config.trees, 2 ** (config.depth + 1) - 1)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape), prior
    )
    if not len(rows):
        return forest
    grower = _TreeGrower(rows, np.asarray(constraints), config)
    margins = np.full(len(rows), prior)
    for i in range(config.trees):
        tree = Forest(*(array[i : i + 1] for array in forest[:3]), prior=0.0)
        probabilities = _sigmoid(margins)
        grower.grow(tree, labels - probabilities, probabilities * (1 - probabilities))
        margins += tree.margins(rows)
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


class _TreeGrower:
    """Fits successive trees to the same training rows, binning the features only once."""

    def __init__(
        self, rows: np.ndarray, constraints: np.ndarray, config: BoostingConfig
    ):
        self._rows = rows
        self._trends = constraints
        self._settings = config
        self._random = np.random.default_rng(config.seed)
        edges = np.quantile(rows, np.arange(1, config.bins) / config.bins, axis=0)
        self._bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges.T, rows.T)]
        )

    def grow(self, tree: Forest, residuals: np.ndarray, hessians: np.ndarray) -> None:
        """Fit a single-tree forest in place. An unsplit node passes all rows to its left child."""
        n_features = len(self._trends)
        n_sampled = max(round(n_features * self._settings.feature_share), 1)
        features = self._random.permutation(n_features)[:n_sampled]
        root_value = residuals.sum() / (hessians.sum() + self._settings.ridge)
        level = {0: _Node(np.arange(len(residuals)), root_value, -np.inf, np.inf)}
        for _ in range(self._settings.depth):
            parents, level = level, {}
            for node_id, node in parents.items():
                split = self._best_split(node, features, residuals, hessians)
                if split is None:
                    level[2 * node_id + 1] = node
                    continue
                feature, left, right = split
                column = self._rows[:, feature]
                gap = column[left.members].max(), column[right.members].min()
                tree.features[0, node_id], tree.thresholds[0, node_id] = (
                    feature,
                    np.mean(gap),
                )
                level[2 * node_id + 1], level[2 * node_id + 2] = left, right
        for node_id, node in level.items():
            tree.values[0, node_id] = self._settings.learning_rate * node.value

    def _best_split(
        self,
        node: _Node,
        features: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[int, _Node, _Node] | None:
        config, row_ids = self._settings, node.members
        bins = self._bins[np.ix_(row_ids, features)]
        flat_bins = (bins + np.arange(len(features)) * config.bins).ravel()

        def sum_by_side(weights: np.ndarray) -> np.ndarray:
            """Sum the weights to the left and right of every bin edge, for each feature."""
            hist = np.bincount(
                flat_bins, weights.repeat(len(features)), len(features) * config.bins
            )
            left = hist.reshape(len(features), -1).cumsum(axis=1)
            return np.stack([left, left[:, -1:] - left])

        residual_sums = sum_by_side(residuals[row_ids])
        hessian_sums = sum_by_side(hessians[row_ids]) + config.ridge
        values = np.clip(residual_sums / hessian_sums, node.floor, node.ceiling)
        gains = (2 * residual_sums * values - hessian_sums * values**2).sum(axis=0)
        is_valid = (
            sum_by_side(np.ones(len(row_ids))).min(axis=0) >= config.min_leaf_rows
        ) & (self._trends[features, None] * (values[1] - values[0]) >= 0)
        gains = np.where(is_valid, gains - gains[:, -1:], 0)
        best, edge = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best, edge] <= 1e-9:
            return None
        midpoint = values[:, best, edge].mean()
        low = (node.floor, midpoint)
        high = (midpoint, node.ceiling)
        inherited = (node.floor, node.ceiling)
        bounds = {1: (low, high), -1: (high, low), 0: (inherited, inherited)}[
            self._trends[features[best]]
        ]
        right_mask = bins[:, best] > edge
        left = _Node(row_ids[~right_mask], values[0, best, edge], *bounds[0])
        return (
            features[best],
            left,
            _Node(row_ids[right_mask], values[1, best, edge], *bounds[1]),
        )
