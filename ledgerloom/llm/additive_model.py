"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair.
The tables are learned by cyclic boosting, which fits a shallow tree to each term in turn.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian to shrink updates for leaves with few rows.
_SHRINKAGE = 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for up to `max_bins` quantile bins, each midway between two distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    split_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = np.searchsorted(
            np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
        )
        split_indices = np.intersect1d(split_indices, quantiles)
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


@dataclass
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        """Create a term with a zero-initialised table."""
        edges = [all_edges[feature] for feature in features]
        return cls(features, edges, np.zeros([len(axis) + 1 for axis in edges]))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(axis, rows[:, i])
            for i, axis in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model; inspect `terms` for the contribution of each feature and interaction."""

    intercept: float
    terms: list[Term]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    n_rounds: int = 60,
    learning_rate: float = 0.05,
    bins: int = 256,
    pairs: int = 8,
    pair_bins: int = 32,
) -> AdditiveModel:
    """Fit the main effects, then the `pairs` interactions that best explain the residuals.

    With no training rows the model predicts 0.5; with a single class it favours that class.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(rows), intercept)

    def boost(terms: list[Term], fit_tree) -> None:
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(n_rounds):
            for term, cells in zip(terms, cells_by_term):
                step = learning_rate * fit_tree(
                    _build_gradient_histogram(term, cells, labels, log_odds)
                )
                term.table += step
                np.add(log_odds, step.take(cells), out=log_odds)

    def score_interaction(term: Term) -> float:
        return _compute_quadrant_gains(
            _build_gradient_histogram(term, term.cells(rows), labels, log_odds)
        ).max()

    fine_edges, coarse_edges = (
        [compute_bin_edges(column, n) for column in rows.T] for n in (bins, pair_bins)
    )
    main_effects = [
        Term.empty((feature,), fine_edges) for feature in range(rows.shape[1])
    ]
    boost(main_effects, _fit_interval_tree)
    candidates = [
        Term.empty(pair, coarse_edges) for pair in combinations(range(rows.shape[1]), 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    boost(interactions, _fit_quadrant_tree)
    return AdditiveModel(intercept, main_effects + interactions)


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood gradient and negative Hessian per cell, stacked along axis 0."""
    probs = sigmoid(log_odds)
    derivatives = (labels - probs, probs * (1 - probs))
    sums = [
        np.bincount(cells, derivative, term.table.size) for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's Newton step from its gradient and Hessian sums."""
    return sums[0] / (sums[1] + _SHRINKAGE)


def leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute the gain from applying a leaf's Newton step."""
    return sums[0] * leaf_value(sums)


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1)
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], leaf_value(total))
    left = histogram.cumsum(axis=1)[:, :-1]
    split_bin = np.argmax(leaf_gain(left) + leaf_gain(total[:, None] - left)) + 1
    children = np.split(histogram, [split_bin], axis=1)
    return np.concatenate([_fit_interval_tree(child, depth - 1) for child in children])


def _compute_quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting both features after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            leaf_gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree with one split on each of two features and return the leaf value for each cell."""
    gains = _compute_quadrant_gains(histogram)
    row_split, col_split = (
        index + 1 for index in np.unravel_index(gains.argmax(), gains.shape)
    )
    values = np.zeros(gains.shape)
    for rows in (slice(row_split), slice(row_split, None)):
        for columns in (slice(col_split), slice(col_split, None)):
            values[rows, columns] = leaf_value(
                histogram[:, rows, columns].sum(axis=(1, 2))
            )
    return values
