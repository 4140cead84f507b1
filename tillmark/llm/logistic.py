"""Logistic regression on a bounded sample, or on a histogram that aggregates any number of rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, tanh

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LogisticModel:
    """A linear model for the log-odds of the positive class."""

    intercept: float
    slopes: tuple[float, ...]

    def of_rows(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a matrix with one column per feature."""
        return features @ np.array(self.slopes) + self.intercept

    def of_columns(self, *features: Column) -> Column:
        """Return the log-odds as a Spark column expression."""
        terms = (
            slope * feature
            for slope, feature in zip(self.slopes, features, strict=True)
        )
        return sum(terms, lit(self.intercept))

    def loss(
        self, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> float:
        """Return the negative log-likelihood, weighting rows by ``counts``."""
        return _log_loss(self.of_rows(features), labels, counts)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return (1 + tanh(log_odds / 2)) / 2


def _log_loss(log_odds: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    return float(counts @ np.logaddexp(0, np.where(labels, -log_odds, log_odds)))


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray | None = None,
    ridge: float = 0.1,
) -> LogisticModel:
    """Fit a logistic regression model using the damped Newton method.

    The ridge penalty keeps the weights finite on separable or single-class data. With no data, the model
    predicts a probability of 0.5.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    counts = np.ones(len(labels)) if counts is None else counts

    def objective(weights: np.ndarray) -> float:
        return (
            _log_loss(design @ weights, labels, counts) + ridge / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (counts * (predicted - labels)) + ridge * weights
        hessian = (
            design.T * (counts * predicted * (1 - predicted))
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return LogisticModel(float(weights[0]), tuple(weights[1:].tolist()))
