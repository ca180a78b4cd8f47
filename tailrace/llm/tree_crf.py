"""A conditional random field on forests, with exact inference by sum-product message passing.

Each node has one potential per state, summed over its features in log space. Each edge has one
potential per pair of parent and child states. Messages pass up from the leaves and then down from
the roots, one level at a time across a whole batch of trees.
"""

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Each node's parent (-1 for a root) and depth. `features[i]` belongs to node `owners[i]`."""

    parents: np.ndarray
    depths: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return the non-root node indices grouped by depth, shallowest first."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]


class TreeModel(NamedTuple):
    """Log potentials for nodes (feature by state) and edges (parent state by child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray


def concat_forests(forests: list[Forest]) -> Forest:
    """Concatenate forests, offsetting their node indices."""
    offsets = np.cumsum([0, *(len(forest.parents) for forest in forests)])
    reindexed = [
        (np.where(parents < 0, -1, parents + offset), depths, owners + offset, features)
        for (parents, depths, owners, features), offset in zip(forests, offsets)
    ]
    return Forest(*map(np.concatenate, zip(*reindexed)))


def compute_marginals(
    forest: Forest, model: TreeModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's state marginals and the expected count of each parent-child state pair."""
    potentials = np.exp(model.edge_weights)
    levels = forest.levels()
    evidence = _scatter_add(
        model.node_weights, forest.features, forest.owners, len(forest.parents)
    )
    for level in reversed(levels):
        np.add.at(
            evidence,
            forest.parents[level],
            np.log(_softmax(evidence[level]) @ potentials.T),
        )
    beliefs = _softmax(evidence)
    edge_counts = np.zeros_like(potentials)
    for level in levels:
        inside = beliefs[level]
        outside = beliefs[forest.parents[level]] / (inside @ potentials.T)
        edge_counts += outside.T @ inside * potentials
        beliefs[level] = outside @ potentials * inside
    return beliefs, edge_counts


def fit_tree_model(
    forest: Forest,
    states: np.ndarray,
    shape: tuple[int, int],
    num_steps: int = 80,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.2,
) -> TreeModel:
    """Maximise the likelihood of the nodes' `states` with Adam. `shape` is (features, states)."""
    num_features, num_states = shape
    used_features, features = np.unique(forest.features, return_inverse=True)
    forest = forest._replace(features=features)
    one_hot = np.eye(num_states)[states]
    has_parent = forest.parents >= 0
    observed_edges = one_hot[forest.parents[has_parent]].T @ one_hot[has_parent]
    weights = np.zeros((len(used_features) + num_states, num_states))
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, num_steps + 1):
        beliefs, expected_edges = compute_marginals(
            forest, TreeModel(weights[:-num_states], weights[-num_states:])
        )
        node_gradient = _scatter_add(
            one_hot - beliefs, forest.owners, features, len(used_features)
        )
        gradient = (
            np.vstack([node_gradient, observed_edges - expected_edges])
            - l2_penalty * weights
        )
        moment1 += 0.2 * (gradient - moment1)
        moment2 += 0.1 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-8)
        )
        weights += learning_rate * (1 - step / (num_steps + 1)) * direction
    node_weights = np.zeros((num_features, num_states))
    node_weights[used_features] = weights[:-num_states]
    return TreeModel(node_weights, weights[-num_states:])


def _scatter_add(
    rows: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Sum each `rows[sources[i]]` into row `targets[i]` of a new matrix with `size` rows."""
    return np.column_stack(
        [np.bincount(targets, column.take(sources), size) for column in rows.T]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    by_state = np.ascontiguousarray(logits.T)
    exp_logits = np.exp(by_state - by_state.max(axis=0))
    return (exp_logits / exp_logits.sum(axis=0)).T
