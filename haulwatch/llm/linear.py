"""Logistic regression on sparse features, fitted to a bounded sample and applied in tasks."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from haulwatch.llm.ragged import find_runs


class SparseRows(NamedTuple):
    """A matrix given by its entries that aren't zero."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each row's weighted sum."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])
            * 1.0
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> SparseRows:
    """The matrix of how often each (row, column) is named."""
    cells, offsets = find_runs(np.sort(rows.astype(np.int64) << 32 | columns))
    return SparseRows(cells >> 32, cells & 0xFFFFFFFF, np.diff(offsets), shape)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Log-probabilities from logits that have one row per class."""
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def class_logits(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """One row of logits per class. The last of a class's weights is its intercept."""
    return np.stack([features.times(of_class) + of_class[-1] for of_class in weights])


def fit_softmax_regression(
    features: SparseRows, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Weights for :func:`class_logits`, from each class's probability for each row."""
    shape = (len(targets), features.shape[1] + 1)
    by_column = features.transposed()

    def objective(flat: np.ndarray) -> tuple[float, np.ndarray]:
        log_chances = log_softmax(class_logits(features, flat.reshape(shape)))
        errors = np.exp(log_chances) - targets
        slope = np.concatenate([np.append(by_column.times(e), e.sum()) for e in errors])
        return (
            penalty / 2 * flat @ flat - (targets * log_chances).sum(),
            slope + penalty * flat,
        )

    return minimize(objective, np.zeros(shape).ravel()).reshape(shape)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    steps: int = 60,
) -> np.ndarray:
    """L-BFGS with a backtracking line search. ``objective`` gives a value and its gradient."""
    point, history = start, deque(maxlen=8)
    value, slope = objective(point)
    for _ in range(steps):
        if np.abs(slope).max() < 1e-4:
            break
        step = -_apply_inverse_hessian(slope, history)
        while (tried := objective(point + step))[0] > value + 1e-4 * slope @ step:
            step /= 2
        if step @ (change := tried[1] - slope) > 1e-12:
            history.append((step, change))
        point, (value, slope) = point + step, tried
    return point


def _apply_inverse_hessian(slope: np.ndarray, history: deque) -> np.ndarray:
    """The gradient times the inverse curvature that the last steps suggest."""
    if not history:
        return slope / np.linalg.norm(slope)
    shares = []
    for step, change in reversed(history):
        shares.append(step @ slope / (step @ change))
        slope = slope - shares[-1] * change
    step, change = history[-1]
    slope = slope * (step @ change / (change @ change))
    for (step, change), share in zip(history, reversed(shares)):
        slope = slope + step * (share - change @ slope / (step @ change))
    return slope
