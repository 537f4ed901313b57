"""Gradient-boosted trees trained on a small sample and compiled to a single SQL expression (Friedman, 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from filmlake.llm.arrays import sigmoid

_N_TREES = 40
_MAX_DEPTH = 5
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5
_SPLITS_PER_FEATURE = 24


class Split(NamedTuple):
    """An internal tree node: follows ``low`` if the feature is at most ``limit``, else ``high``. Leaves are floats."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_trees(features: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees whose outputs sum to the log-odds of label 1. Each tree is a Newton step on the logistic loss."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    candidate_splits = [
        (feature, int(limit))
        for feature, values in enumerate(features.T)
        for limit in np.unique(np.quantile(values, quantiles, method="lower"))[:-1]
    ]
    low_masks = features[:, [feature for feature, _ in candidate_splits]] <= np.array(
        [limit for _, limit in candidate_splits]
    )

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Tree:
        gains = (
            _compute_split_gains(low_masks[rows], gradients[rows], hessians[rows])
            if remaining_depth
            else np.zeros(0)
        )
        if gains.max(initial=0) < _MIN_GAIN:
            return round(
                float(
                    -_LEARNING_RATE
                    * gradients[rows].sum()
                    / (hessians[rows].sum() + _L2_PENALTY)
                ),
                5,
            )
        is_low = low_masks[rows, gains.argmax()]
        return Split(
            *candidate_splits[gains.argmax()],
            grow_tree(rows[is_low], remaining_depth - 1),
            grow_tree(rows[~is_low], remaining_depth - 1),
        )

    trees, margins = [], np.zeros(len(labels))
    for _ in range(_N_TREES):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        trees.append(grow_tree(np.arange(len(labels)), _MAX_DEPTH))
        margins += predict(trees[-1:], features)
    return trees


def predict(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of the tree outputs) for each row of ``features``."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, float):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def trees_to_sql(trees: list[Tree], features_name: str) -> str:
    """Return SQL that sums the tree outputs for the feature array named ``features_name``."""

    def compile_tree(tree: Tree) -> str:
        if isinstance(tree, float):
            return f"{tree!r}D"
        return f"if({features_name}[{tree.feature}] <= {tree.limit}, {compile_tree(tree.low)}, {compile_tree(tree.high)})"

    return f"aggregate(array({', '.join(map(compile_tree, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(inputs @ weights)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return round(float(weights[0]), 5), round(float(weights[1]), 5)


def _compute_split_gains(
    low_masks: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the loss reduction of each candidate split, rounded so equally good splits tie on every machine."""
    total_gradient = gradients.sum()
    total_hessian = hessians.sum()
    low_gradient, low_hessian = np.stack([gradients, hessians]) @ low_masks
    return (
        low_gradient**2 / (low_hessian + _L2_PENALTY)
        + (total_gradient - low_gradient) ** 2
        / (total_hessian - low_hessian + _L2_PENALTY)
        - total_gradient**2 / (total_hessian + _L2_PENALTY)
    ).round(6)
