"""Gradient-boosted trees over small integer features, trained on a bounded sample and evaluated in SQL."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from moatlog.functions.sql import quote

_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


class Split(NamedTuple):
    feature: int
    cut: int
    low: Tree
    high: Tree


Tree = Split | float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit boosted trees, each taking a Newton step on the logistic loss of the ensemble so far."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        predicted = sigmoid(log_odds)
        trees.append(
            _grow_tree(
                features,
                labels - predicted,
                predicted * (1 - predicted),
                depth,
                learning_rate,
            )
        )
        log_odds += _predict_tree(trees[-1], features)
    return trees


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if depth and len(features):
        n_bins = features.max() + 1
        left_residual, left_hessian = (
            np.array(
                [np.bincount(column, values, n_bins) for column in features.T]
            ).cumsum(axis=1)
            for values in (residuals, hessians)
        )
        gains = _structure_score(left_residual, left_hessian) + _structure_score(
            residual_sum - left_residual, hessian_sum - left_hessian
        )
        if gains.max() - _structure_score(residual_sum, hessian_sum) > _MIN_GAIN:
            feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
            is_left = features[:, feature] <= threshold
            children = (
                _grow_tree(
                    features[mask],
                    residuals[mask],
                    hessians[mask],
                    depth - 1,
                    learning_rate,
                )
                for mask in (is_left, ~is_left)
            )
            return Split(feature, threshold, *children)
    return float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))


def _structure_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + _L2_PENALTY)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.cut
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sum(_predict_tree(tree, features) for tree in trees)


def margin_sql(trees: list[Tree], features: str) -> str:
    """Return the SQL equivalent of ``predict_margins``, given the name of a feature array."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return quote(tree)
        return f"IF({features}[{tree.feature}] <= {tree.cut}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (margin, leaf) -> margin + leaf)"


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds, lightly regularised toward 1 and 0."""
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (
            predicted * (1 - predicted)
        ) @ design_matrix + np.eye(2)
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (labels - predicted) - (coefs - prior)
        )
    return float(coefs[0]), float(coefs[1])


def precision_threshold(probabilities: np.ndarray, precision: float) -> float:
    """Return the lowest threshold in [0.5, 1] above which the calibrated probabilities average at least ``precision``."""
    for threshold in np.linspace(0.5, 1, 101):
        selected = probabilities[probabilities > threshold]
        if selected.sum() >= precision * len(selected):
            break
    return float(threshold)
