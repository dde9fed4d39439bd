"""Linear classifiers for a few hundred features, fitted with Newton's method."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Maps signed margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_ITERATIONS = 50
_INTERCEPT_PENALTY = 1e-3
_ROWS_PER_BATCH = 1024


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge loss and its derivatives, for a primal SVM (Chapelle, 2007)."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivatives, treating margins as log-odds."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def fit(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray, loss: Loss
) -> np.ndarray:
    """Minimize the cost-weighted loss with an L2 penalty and return the weights, intercept last."""
    signs = np.where(is_positive, 1.0, -1.0)[:, None]
    penalty = np.append(np.ones(features.shape[1]), _INTERCEPT_PENALTY)

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(features), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            yield np.hstack([features[rows] * signs[rows], signs[rows]]), costs[rows]

    def objective(weights: np.ndarray) -> float:
        losses = (
            batch_costs @ loss(batch @ weights)[0]
            for batch, batch_costs in iter_batches()
        )
        return sum(losses) + penalty @ weights**2 / 2

    weights = np.zeros(len(penalty))
    for _ in range(_MAX_ITERATIONS):
        gradient = penalty * weights
        hessian = np.diag(penalty)
        for batch, batch_costs in iter_batches():
            _, slopes, curvatures = loss(batch @ weights)
            gradient += batch.T @ (batch_costs * slopes)
            scaled_batch = (batch * np.sqrt(batch_costs * curvatures)[:, None])[
                curvatures > 0
            ]
            hessian += scaled_batch.T @ scaled_batch
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step /= 2
        weights = weights - step
    return weights
