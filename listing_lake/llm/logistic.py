"""Logistic regression on a feature matrix that fits in memory."""

import numpy as np

_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and intercept to `targets` in [0, 1] using Newton's method with step halving.

    A positive ridge `penalty` guarantees that a minimum exists, even for empty input or separable classes.
    """
    design = np.column_stack([features, np.ones(len(features))])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * candidate @ candidate
        )

    params = np.zeros(design.shape[1])
    while True:
        probs = sigmoid(design @ params)
        current_loss = loss(params)
        gradient = design.T @ (weights * (probs - targets)) + penalty * params
        scaled = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(params)), gradient
        )
        if not gradient @ step > _TOLERANCE * (1 + current_loss):
            return params[:-1], float(params[-1])
        while loss(params - step) > current_loss:
            step /= 2
        params = params - step
