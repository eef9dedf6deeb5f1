"""Small linear models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def minimise(gradient, size: int, step: float, rounds: int = 300, tolerance: float = 1e-5) -> np.ndarray:
    """Accelerated gradient descent from zero; ``gradient`` maps weights to their gradient."""
    weights = np.zeros(size, np.float32)
    ahead, momentum = weights.copy(), 1.0
    for _ in range(rounds):
        slope = gradient(ahead).astype(np.float32)
        new = ahead - np.float32(step) * slope
        if np.dot(slope, new - weights) > 0:  # going uphill: start the momentum again
            momentum = 1.0
        larger = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + np.float32((momentum - 1) / larger) * (new - weights)
        moved = np.abs(new - weights).max()
        weights, momentum = new, larger
        if moved < tolerance * max(np.abs(weights).max(), 1):
            break
    return weights


def curvature(x: np.ndarray, rounds: int = 30) -> float:
    """Largest eigenvalue of ``x.T @ x``, slightly over-estimated, by power iteration."""
    v = np.full(x.shape[1], 1 / np.sqrt(x.shape[1]), np.float32)
    size = 1e-12
    for _ in range(rounds):
        v = x.T @ (x @ v)
        size = float(np.linalg.norm(v))
        if size < 1e-12:
            return 1e-12
        v /= size
    return 1.1 * size


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression; the last column of ``x`` is the constant and is not shrunk."""
    x, y, n = x.astype(np.float32), y.astype(np.float32), max(len(y), 1)
    free = np.ones(x.shape[1], np.float32)
    free[-1] = 0
    return minimise(lambda w: x.T @ (sigmoid(x @ w) - y) / n + ridge * free * w, x.shape[1],
                    1.0 / (curvature(x) / n / 4 + ridge))


def support_vectors(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; ``y`` is -1 or 1."""
    x, y, n = x.astype(np.float32, copy=False), y.astype(np.float32), max(len(y), 1)
    return minimise(lambda w: -2 * x.T @ (y * np.maximum(0, 1 - y * (x @ w))) / n + ridge * w, x.shape[1],
                    1.0 / (2 * curvature(x) / n + ridge))
