"""Shared utilities for linear classifiers: sparse features, the logistic link and L-BFGS."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A sparse COO matrix whose duplicate entries are summed. The last weight is the intercept."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        terms = self.values * weights[self.columns]
        return np.bincount(self.rows, terms, self.n_rows) + weights[-1]

    def gradient(self, margin_gradients: np.ndarray, size: int) -> np.ndarray:
        """Return the gradient of the total loss, given its derivative with respect to each margin."""
        feature_gradients = np.bincount(
            self.columns, self.values * margin_gradients[self.rows], size - 1
        )
        return np.append(feature_gradients, margin_gradients.sum())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logit(probability: float) -> float:
    """Return the log-odds of a probability, clipped to stay finite at 0 and 1."""
    probability = np.clip(probability, 1e-9, 1 - 1e-9)
    return np.log(probability / (1 - probability))


def minimize(
    objective: Objective,
    weights: np.ndarray,
    max_evaluations: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a loss with L-BFGS, stopping once the relative improvement is at most ``tolerance``."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient / (np.linalg.norm(gradient) + 1e-30)
    for _ in range(max_evaluations):
        new_loss, new_gradient = objective(weights + step)
        if new_loss > loss + 1e-4 * (gradient @ step):
            step = step / 3
            continue
        weights = weights + step
        grad_diff = new_gradient - gradient
        if loss - new_loss <= tolerance * abs(loss):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        loss, gradient = new_loss, new_gradient
        step = _compute_lbfgs_step(gradient, history)
    return weights


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step from recent updates using the two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
