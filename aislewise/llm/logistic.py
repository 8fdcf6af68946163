"""Logistic regression on a bounded, sparse sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)

    def beside(self, dense: np.ndarray) -> SparseRows:
        """Return a new matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        entries = zip(self[:3], (rows, columns + self.width, dense.ravel()))
        return SparseRows(
            *map(np.concatenate, entries), self.height, self.width + dense.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalties: np.ndarray,
) -> np.ndarray:
    """Return the coefficients that minimize the sample-weighted log loss plus a per-coefficient L2 penalty."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalties @ weights**2 / 2
        )
        return (
            loss,
            features.transposed_times(sample_weights * (sigmoid(logits) - labels))
            + l2_penalties * weights,
        )

    return _minimize(loss_and_gradient, np.zeros(features.width))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` that returns (loss, gradient)."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_inverse_hessian_times(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if not step @ (trial[1] - gradient) > 0:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
