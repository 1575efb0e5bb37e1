"""Logistic regression on a bounded sample, used as the output layer of the classifiers."""

import numpy as np

_MAX_ROUNDS, _TOLERANCE = 50, 1e-6


def logit(probability):
    return np.log(probability / (1 - probability))


def sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights to soft ``targets`` in [0, 1] using the damped Newton method.

    The L2 penalty shrinks the weights towards ``prior`` rather than zero, so an empty training set returns ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return np.sum(
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    for _ in range(_MAX_ROUNDS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + ridge * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
