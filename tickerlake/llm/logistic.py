"""Logistic regression on a small set of distinct feature vectors pre-aggregated by Spark."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

_NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method.

    Each row represents ``counts`` examples, of which the fraction ``targets`` is positive. A ridge
    penalty of 0.1 keeps the weights finite, and makes them zero if there are no examples.
    """
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge @ weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def logistic_probability(weights: np.ndarray, features: Sequence[Column]) -> Column:
    """Return the fitted model's predicted probability as a column expression."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms)))
