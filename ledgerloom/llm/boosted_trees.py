"""Gradient-boosted decision trees (Friedman, 2001) that are scored as one SQL expression."""

from dataclasses import dataclass

import numpy as np

from ledgerloom.functions.sql import literal
from ledgerloom.llm.additive_model import (
    compute_bin_edges,
    leaf_gain,
    leaf_value,
    sigmoid,
)

_BINS = 64
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows to `below` if the feature is <= `threshold`. Leaves are floats."""

    feature: int
    threshold: float
    below: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of label 1."""

    trees: list[Split | float]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds for each feature row."""
        return sum(_evaluate(tree, rows) for tree in self.trees)

    def as_sql(self, features: str) -> str:
        """Return a SQL expression that computes the log-odds from a feature array."""
        return _sum_sql([_tree_sql(tree, features) for tree in self.trees])


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees sequentially, each as a Newton step on the current ensemble's logistic loss."""
    edges = [compute_bin_edges(column, _BINS) for column in rows.T]
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    cells = bins + _BINS * np.arange(len(edges))

    def grow_tree(
        indices: np.ndarray, derivatives: np.ndarray, max_depth: int
    ) -> Split | float:
        total = derivatives[:, indices].sum(axis=1)
        if max_depth:
            weights = np.repeat(derivatives[:, indices], len(edges), axis=1)
            sums = [
                np.bincount(cells[indices].ravel(), w, _BINS * len(edges))
                for w in weights
            ]
            left = np.reshape(sums, (2, len(edges), _BINS)).cumsum(axis=2)
            gains = (
                leaf_gain(left)
                + leaf_gain(total[:, None, None] - left)
                - leaf_gain(total)
            )
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] > _MIN_GAIN:
                is_left = bins[indices, feature] <= split_bin
                children = (
                    grow_tree(indices[mask], derivatives, max_depth - 1)
                    for mask in (is_left, ~is_left)
                )
                return Split(int(feature), float(edges[feature][split_bin]), *children)
        return float(learning_rate * leaf_value(total))

    trees, log_odds = [], np.zeros(len(rows))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        derivatives = np.array([labels - probs, probs * (1 - probs)])
        trees.append(grow_tree(np.arange(len(rows)), derivatives, depth))
        log_odds += _evaluate(trees[-1], rows)
    return BoostedTrees(trees)


def fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out log-odds (Platt, 1999)."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    params = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        params += np.linalg.solve(hessian, (targets - probs) @ inputs)
    return float(params[0]), float(params[1])


def _evaluate(node: Split | float, rows: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(rows), node)
    is_left = rows[:, node.feature] <= node.threshold
    return np.where(is_left, _evaluate(node.below, rows), _evaluate(node.above, rows))


def _tree_sql(node: Split | float, features: str) -> str:
    if not isinstance(node, Split):
        return literal(node)
    children_sql = (
        f"{_tree_sql(node.below, features)}, {_tree_sql(node.above, features)}"
    )
    return (
        f"IF({features}[{node.feature}] <= {literal(node.threshold)}, {children_sql})"
    )


def _sum_sql(terms: list[str]) -> str:
    """Sum SQL terms as a balanced tree to keep the expression shallow for large ensembles."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]
