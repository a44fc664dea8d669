"""Logistic regression on features in memory."""

from __future__ import annotations

import numpy as np


def chance(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The chance of each row of features; the intercept comes first in ``weights``."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def fit_logistic(features: np.ndarray, good: np.ndarray, penalty: float = 1e-4, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept comes first."""
    features = np.concatenate([np.ones((len(features), 1)), features], 1)
    weights, ridge = np.zeros(features.shape[1]), np.full(features.shape[1], penalty * len(features))
    for _ in range(steps):
        now = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (now - good) + ridge * weights
        curve = (features * (now * (1 - now))[:, None]).T @ features + np.diag(ridge + 1e-9)
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-3:
            break
    return weights
