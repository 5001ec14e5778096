"""Optimisation routines for the classifiers, which have only a few dozen weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, clipped so they are never exactly 0 or 1."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def minimize(objective: Objective, n_params: int, max_iter: int = 100) -> np.ndarray:
    """Minimise a smooth convex objective returning (value, gradient) with BFGS, starting at 0."""
    params = np.zeros(n_params)
    inverse_hessian = np.eye(n_params)
    value, gradient = objective(params)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-6:
            break
        step = -inverse_hessian @ gradient
        for _ in range(30):
            next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * gradient @ step:
                break
            step /= 2
        gradient_delta = next_gradient - gradient
        curvature = step @ gradient_delta
        if curvature <= 0:
            break
        projection = np.eye(n_params) - np.outer(step, gradient_delta) / curvature
        inverse_hessian = projection @ inverse_hessian @ projection.T
        inverse_hessian += np.outer(step, step) / curvature
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its weights and mean loss."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + ridge / 2 * weights @ weights
        )
        gradient = features.T @ (sigmoid(log_odds) - labels) + ridge * weights
        return loss / len(labels), gradient / len(labels)

    weights = minimize(objective, features.shape[1])
    return weights, objective(weights)[0]
