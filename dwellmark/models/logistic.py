"""Logistic regression on counts that Spark has aggregated to one row per distinct feature combination."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MAX_NEWTON_STEPS = 100
# The fit has converged when no weight changes by more than this.
CONVERGENCE_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def one_hot_encode(codes: np.ndarray, cardinalities: Sequence[int]) -> np.ndarray:
    """One-hot encode each column of ``codes`` and concatenate the results horizontally."""
    return np.hstack(
        [
            np.eye(cardinality)[codes[:, column]]
            for column, cardinality in enumerate(cardinalities)
        ]
    )


def fit_logistic(
    design: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    penalty: np.ndarray,
    offset: float = 0.0,
) -> np.ndarray:
    """Return the weights that minimise log loss plus ``weights @ penalty @ weights / 2``, using damped Newton steps.

    Each ``design`` row represents ``totals`` observations, of which ``positives`` (possibly fractional) are positive.
    Its log odds are ``offset + row @ weights``. The penalty must be positive definite, which keeps all weights finite.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = offset + design @ weights
        return (
            totals @ np.logaddexp(0.0, log_odds)
            - positives @ log_odds
            + weights @ penalty @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probability = sigmoid(offset + design @ weights)
        gradient = design.T @ (totals * probability - positives) + penalty @ weights
        step = np.linalg.solve(
            design.T * (totals * probability * (1 - probability)) @ design + penalty,
            gradient,
        )
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() > CONVERGENCE_TOLERANCE
            and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= CONVERGENCE_TOLERANCE:
            break
    return weights
