"""Logistic regression for datasets small enough to fit in a single process."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimize logistic loss plus ``l2_penalty / 2`` times their squared L2 norm.

    ``targets`` are probabilities, and ``sample_weights`` are per-row weights. Uses Newton's method,
    halving each step until it reduces the loss. Empty input returns all-zero weights.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + l2_penalty * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < _TOLERANCE:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights
