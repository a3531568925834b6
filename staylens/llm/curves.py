"""A logistic curve that turns a raw score into a probability."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, positive: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope from ``n`` cases at each ``x``, ``positive`` of them (or their summed weight) positive.

    One case of each kind, at 0 and at 1, stands for what is known before any data.
    """
    x, positive, n = np.append(x, [0.0, 1.0]), np.append(positive, [0.0, 1.0]), np.append(n, [1.0, 1.0])
    design, weights = np.column_stack([np.ones(len(x)), x]), np.array([-3.0, 6.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (positive - n * p) - 0.01 * weights
        curvature = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return float(weights[0]), float(weights[1])
