"""Estimates labeling function accuracies without ground truth. Votes are positive (1), negative (-1) or abstain (0).

The model assumes that labeling functions are conditionally independent, each with its own accuracy when it votes.
Expectation-maximisation (EM) estimates the accuracies from their agreement. See Ratner et al., "Data Programming" (2016).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.logistic import logit, sigmoid

MAX_LABELERS = 12
# Pseudo-count prior of 8 correct votes out of 10 per labeling function. This breaks the symmetry between the two
# classes and keeps the estimates stable on small datasets.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_ROUNDS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Holds the class balance (fraction of positive rows) and the accuracy of each labeling function."""

    balance: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        votes: Column,
        num_labelers: int,
        balance: float | None = None,
    ) -> "LabelModel":
        """Fit the model to the ``votes`` array column. If ``balance`` is given, it is held fixed.

        Rows with the same vote pattern are interchangeable, so Spark aggregates them once and EM iterates over the
        pattern counts. There are at most ``3 ** num_labelers`` patterns.
        """
        if num_labelers > MAX_LABELERS:
            raise ValueError(f"at most {MAX_LABELERS} labelers are supported")
        pattern_counts = sorted(df.groupBy(votes.alias("votes")).count().collect())
        patterns = np.array([pattern for pattern, _ in pattern_counts], float).reshape(
            -1, num_labelers
        )
        return cls.from_counts(
            patterns, np.array([count for _, count in pattern_counts], float), balance
        )

    @classmethod
    def from_counts(
        cls, patterns: np.ndarray, counts: np.ndarray, balance: float | None = None
    ) -> "LabelModel":
        model = cls(balance or 0.5, np.full(patterns.shape[1], _PRIOR_ACCURACY))
        total_votes = counts @ (patterns != 0)
        for _ in range(_MAX_ROUNDS):
            positive_counts = counts * model.posterior(patterns)
            correct_votes = positive_counts @ (patterns > 0) + (
                counts - positive_counts
            ) @ (patterns < 0)
            accuracies = np.clip(
                (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES)
                / (total_votes + _PRIOR_VOTES),
                *_ACCURACY_RANGE,
            )
            new_balance = balance or (positive_counts.sum() + _PRIOR_VOTES / 2) / (
                counts.sum() + _PRIOR_VOTES
            )
            delta = np.abs(accuracies - model.accuracies).sum() + abs(
                new_balance - model.balance
            )
            model = cls(float(new_balance), accuracies)
            if delta < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(logit(self.balance) + votes @ logit(self.accuracies))

    def posterior_column(self, votes: Column) -> Column:
        weighted_votes = F.zip_with(
            votes,
            F.lit(logit(self.accuracies).tolist()),
            lambda vote, weight: vote * weight,
        )
        log_odds = F.aggregate(
            weighted_votes, F.lit(float(logit(self.balance))), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))
