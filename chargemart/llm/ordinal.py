"""Cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980) on sparse features.

All grades share one weight vector and differ only in their ordered thresholds:

    P(grade > j | x) = sigmoid(dot(weights, x) - thresholds[j]).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS, _STEP_SIZE = 1500, 0.1
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``shape`` in coordinate (COO) format, with ``values`` at (``rows``, ``columns``)."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with ascending ``grades``, ascending ``thresholds`` between them, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        prob_above = _sigmoid(features.times(self.weights)[:, None] - self.thresholds)
        return -np.diff(prob_above, prepend=1.0, append=0.0)

    def gradient(
        self, features: SparseRows, grade_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and threshold gradients of the negative log-likelihood of ``grades[grade_indices]``."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        scores = features.times(self.weights)
        prob_above = _sigmoid(scores - bounds[grade_indices + 1])
        prob_below = _sigmoid(bounds[grade_indices] - scores)
        gap_term = (1 / np.expm1(np.diff(bounds)))[grade_indices]
        grad_bounds = np.bincount(
            grade_indices + 1, -prob_above - gap_term, len(bounds)
        )
        grad_bounds += np.bincount(grade_indices, prob_below + gap_term, len(bounds))
        return features.transposed_times(prob_above - prob_below), grad_bounds[1:-1]


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, l1: float, l2: float
) -> OrdinalModel:
    """Fit the model by maximum likelihood with an elastic-net penalty, using projected Adam.

    Weights and thresholds are constrained to be non-negative, so a row with no features has at most a 50% probability
    of exceeding the lowest grade. Thresholds are parameterized by the logarithms of their gaps to keep them ordered.
    With fewer than two distinct grades, the model is constant and predicts the only grade, or 0 if there is none.
    """
    unique_grades, grade_indices = np.unique(grades, return_inverse=True)
    n_weights = features.shape[1]
    if len(unique_grades) < 2:
        return OrdinalModel(
            unique_grades if len(unique_grades) else np.zeros(1),
            np.zeros(0),
            np.zeros(n_weights),
        )

    params = np.zeros(n_weights + len(unique_grades) - 1)
    weights, first_threshold, log_gaps = np.split(params, [n_weights, n_weights + 1])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    def build_model() -> OrdinalModel:
        return OrdinalModel(
            unique_grades,
            np.cumsum(np.append(first_threshold, np.exp(log_gaps))),
            weights,
        )

    for step in range(_STEPS):
        grad_weights, grad_thresholds = build_model().gradient(features, grade_indices)
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(log_gaps)
        )
        gradient = np.append(grad_weights + l1 + l2 * weights, grad_gaps)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(first_threshold, 0, out=first_threshold)
    return build_model()
