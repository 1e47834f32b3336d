"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector scores each example, and ascending thresholds map the score to a grade:
P(grade > k) = sigmoid(score - thresholds[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 0.01
_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one example per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, giving one score per example."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ row_weights``, giving one weighted sum per feature."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and threshold. Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def log_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    # P(grade) = sigmoid(score - lower) * sigmoid(upper - score) * gap_factor.
    gap_factor = -np.expm1(lower - upper)
    losses = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_factor)
    )
    p_below = _sigmoid(lower - scores)
    p_above = _sigmoid(scores - upper)
    gap_term = 1 / gap_factor - 1
    cutpoint_grad = np.bincount(grades, p_below + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    return losses.sum(), p_above - p_below, cutpoint_grad[1:-1]


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    Grades are 0-based. Weights are non-negative, so no feature can cancel out another. The
    thresholds stay ordered because they are parameterised as the first one plus positive gaps.
    """
    num_features = features.shape[1]
    num_thresholds = int(grades.max())

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = np.cumsum(params[num_features:])
        loss, score_grad, threshold_grad = log_loss(
            features.times(weights), thresholds, grades
        )
        weight_grad = features.transposed_times(score_grad) + penalty
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        return loss + penalty * weights.sum(), np.concatenate([weight_grad, gap_grad])

    lower_bounds = np.concatenate(
        [
            np.zeros(num_features),
            [-np.inf],
            np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
        ]
    )
    solution = _minimise(
        objective,
        np.concatenate([np.zeros(num_features), np.ones(num_thresholds)]),
        lower_bounds,
    )
    return solution[:num_features], np.cumsum(solution[num_features:])


def _minimise(
    objective: Callable, params: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimise a convex function subject to lower bounds, using L-BFGS on the free variables."""
    (value, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        is_free = (params > lower_bounds) | (gradient < 0)
        if np.abs(gradient[is_free]).max() < _TOLERANCE:
            break
        direction = _quasi_newton_step(gradient * is_free, history) * is_free
        for backtracks in range(40):
            trial = np.maximum(params - direction / 2**backtracks, lower_bounds)
            trial_value, trial_gradient = objective(trial)
            if trial_value < value:
                step = trial - params
                grad_diff = (trial_gradient - gradient) * is_free
                history += [(step, grad_diff)] if step @ grad_diff > 1e-12 else []
                params = trial
                value = trial_value
                gradient = trial_gradient
                break
        else:
            if not history:
                break
            history.clear()
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.abs(gradient).max()
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
