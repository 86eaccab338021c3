"""Train a classifier from labelers of unknown reliability, without ground truth labels (Raykar et al., 2010).

Each example's true class is latent. A logistic regression on its categorical features (traits) gives the class odds,
and each labeler votes at class-conditional rates. Expectation-maximisation estimates the rates and the regression
jointly. It only needs a count per combination of votes and features, so its input size is independent of data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from dwellmark.models.logistic import fit_logistic, one_hot_encode, sigmoid

AGAINST, ABSTAIN, FOR = VOTES = range(3)


@dataclass(frozen=True)
class LabelModelPriors:
    """Priors for the label model. They make the two classes identifiable, which the votes alone do not."""

    # Prior rates of against, abstain and for votes: first for negative examples, then for positive ones.
    vote_rates: Sequence[Sequence[float]] = ((0.25, 0.74, 0.01), (0.01, 0.64, 0.35))
    positive_odds: float = 0.5
    # Prior strength as a fraction of the example count, so replicating the corpus does not change the model.
    weight: float = 0.3
    # Assumed minimum precision of a labeler's votes for each class. If only one labeler ever votes, there is no other
    # evidence that its votes are informative.
    least_precision: float = 0.8
    most_iterations: int = 200
    # Convergence threshold: stop when no example's probability changes by more than this.
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.weight, self.positive_odds, np.min(self.vote_rates)) <= 0:
            raise ValueError("Expected rates, odds and their weight must be positive")


@dataclass(frozen=True)
class VoteClassifier:
    """A linear classifier over votes and features. ``rates[true_class, labeler, vote]`` holds the vote rates."""

    rates: np.ndarray
    trait_weights: np.ndarray
    intercept: float

    @property
    def weights(self) -> np.ndarray:
        """Log-odds coefficients for each labeler's three votes, followed by those for each feature level."""
        return np.concatenate(
            [np.log(self.rates[1] / self.rates[0]).ravel(), self.trait_weights]
        )

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        features: np.ndarray,
        num_levels: Sequence[int],
        counts: np.ndarray,
        priors: LabelModelPriors = LabelModelPriors(),
    ) -> VoteClassifier:
        """Fit to rows of votes and features weighted by ``counts``. Empty input returns the prior model."""
        num_labelers = votes.shape[1]
        vote_matrix = one_hot_encode(votes, [len(VOTES)] * num_labelers)
        design = one_hot_encode(features, num_levels)
        prior_rates = np.repeat(
            np.array(priors.vote_rates)[:, None], num_labelers, axis=1
        )
        model = cls(
            prior_rates, np.zeros(design.shape[1]), math.log(priors.positive_odds)
        )
        if not len(counts):
            return model

        sample_weights = counts / counts.sum()
        ridge = priors.weight / 2 * np.eye(design.shape[1])
        full_design = np.hstack([vote_matrix, design])
        prev_posterior = np.inf
        for _ in range(priors.most_iterations):
            posterior = sigmoid(model.intercept + full_design @ model.weights)
            if np.abs(posterior - prev_posterior).max() <= priors.tolerance:
                break
            masses = np.stack([1 - posterior, posterior]) * sample_weights
            adjusted = _enforce_min_precision(
                (masses @ vote_matrix).reshape(prior_rates.shape),
                priors.least_precision,
            )
            smoothed = adjusted + priors.weight * prior_rates
            feature_weights = fit_logistic(
                design, masses[1], sample_weights, ridge, model.intercept
            )
            model = cls(
                smoothed / smoothed.sum(axis=2, keepdims=True),
                feature_weights,
                model.intercept,
            )
            prev_posterior = posterior
        return model


def _enforce_min_precision(vote_counts: np.ndarray, min_precision: float) -> np.ndarray:
    """Reassign excess wrong votes in ``vote_counts[true_class, labeler, vote]`` to the class they voted for."""
    adjusted = vote_counts.copy()
    max_errors = (1 - min_precision) * vote_counts.sum(axis=0)
    for true_class, wrong_vote in enumerate((FOR, AGAINST)):
        excess = np.maximum(
            vote_counts[true_class, :, wrong_vote] - max_errors[:, wrong_vote], 0
        )
        adjusted[true_class, :, wrong_vote] -= excess
        adjusted[1 - true_class, :, wrong_vote] += excess
    return adjusted
