"""Logistic regression on a bounded number of sparse rows, with a penalty on score differences between paired rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-7


@dataclass(frozen=True, eq=False)
class SparseRows:
    """Sparse matrix in coordinate (COO) format: non-zero `values` with their row and column indices."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def minus(self, other: "SparseRows") -> "SparseRows":
        rows = np.append(self.rows, other.rows)
        columns = np.append(self.columns, other.columns)
        cells, inverse_indices = np.unique(
            rows * self.shape[1] + columns, return_inverse=True
        )
        values = np.bincount(inverse_indices, np.append(self.values, -other.values))
        return SparseRows(
            self.shape,
            *np.divmod(cells[values != 0], self.shape[1]),
            values[values != 0],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    ridge: np.ndarray,
    pair_diffs: SparseRows,
    pair_penalty: float,
) -> np.ndarray:
    """Fit weights that minimise the log loss plus a per-weight `ridge` penalty and `pair_penalty` times the squared
    logits of `pair_diffs`. Each row of `pair_diffs` is the difference between two rows that should score similarly.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        deltas = pair_diffs.times(weights)
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + ridge @ weights**2
            + pair_penalty * deltas @ deltas
        )
        gradient = (
            features.transposed_times(sigmoid(logits) - labels) + 2 * ridge * weights
        )
        return loss, gradient + 2 * pair_penalty * pair_diffs.transposed_times(deltas)

    def sum_sq(matrix: SparseRows) -> np.ndarray:
        return np.bincount(matrix.columns, matrix.values**2, len(ridge))

    return _minimize(
        objective,
        curvature=sum_sq(features) / 4
        + 2 * ridge
        + 2 * pair_penalty * sum_sq(pair_diffs),
    )


def _minimize(objective: Callable, curvature: np.ndarray) -> np.ndarray:
    """Minimise a convex objective with L-BFGS, starting at zero. `curvature` upper-bounds the Hessian diagonal."""
    weights = np.zeros(len(curvature))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history, curvature)
        if -gradient @ step <= _TOLERANCE * (1 + loss):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _newton_direction(
    gradient: np.ndarray, history: deque, curvature: np.ndarray
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= curvature
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
