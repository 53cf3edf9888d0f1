"""Weak supervision: train a classifier from noisy labelers' votes instead of ground-truth labels.

A labeler votes 1, -1, or 0 to abstain. Expectation-maximization estimates labeler accuracies from
their agreement (Dawid and Skene, 1979), and the resulting soft labels train a logistic model
(Ratner et al., "Data Programming", 2016). Rows with identical votes and features are
interchangeable, so Spark groups by that pattern and the model is fitted on the counts alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tickerlake.llm.logistic import fit_logistic, logistic_probability, sigmoid

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class WeakClassifier:
    """A logistic classifier with per-column ``weights`` and estimated labeler ``reliabilities``."""

    reliabilities: dict[str, float]
    columns: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        labelers: Sequence[str],
        features: Sequence[str],
        prior: float,
    ) -> "WeakClassifier":
        """Fit on all rows, using the vote columns ``labelers`` and the 0/1 columns ``features``.

        ``prior`` is the probability that a row with no votes is positive. At most
        ``3 ** len(labelers) * 2 ** len(features)`` patterns are collected to the driver.
        """
        columns = (*labelers, *features)
        patterns = sorted(df.groupBy(*columns).count().collect())
        matrix = np.array(patterns, float).reshape(-1, len(columns) + 1)
        votes = matrix[:, : len(labelers)]
        counts = matrix[:, -1]
        reliabilities = estimate_reliabilities(votes, counts)
        soft_labels = sigmoid(votes @ _log_odds(reliabilities) + _log_odds(prior))
        weights = fit_logistic(
            np.insert(matrix[:, :-1], 0, 1, axis=1), soft_labels, counts
        )
        return cls(
            dict(zip(labelers, reliabilities.tolist(), strict=True)), columns, weights
        )

    def probability(self, row: Column) -> Column:
        """Return the positive-class probability for a struct of votes and features."""
        return logistic_probability(
            self.weights, [lit(1), *(row[name] for name in self.columns)]
        )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, assuming it is better than random.

    A single vote carries no agreement signal, so only rows with at least two votes are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimates = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def _log_odds(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))
