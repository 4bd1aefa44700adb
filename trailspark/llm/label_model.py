"""Weak supervision from labeler votes (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016).

Both models are fitted on distinct vote patterns weighted by count, so their cost does not grow with the corpus.
Neither needs ground-truth labels, and their priors make them fall back to a majority vote when data is scarce.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_PRIOR_ACCURACY = 0.85
_PRIOR_POSITIVE_RATE = 0.3
_PRIOR_WEIGHT = 10.0
_TOLERANCE = 1e-5


class LabelModel(NamedTuple):
    """The positive class rate and each labeler's accuracy when it does not abstain."""

    share: float
    accuracies: np.ndarray

    def log_odds(self) -> np.ndarray:
        """Return the prior log-odds, followed by the log-odds weight of each labeler's vote."""
        probs = np.append(self.share, self.accuracies)
        return np.log(probs / (1 - probs))

    def posterior(self, votes: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is positive. `known_labels` is 1 or -1, or 0 if unknown."""
        bias, *weights = self.log_odds()
        return np.where(
            known_labels == 0, _sigmoid(bias + votes @ weights), known_labels > 0
        )


def estimate_labeler_accuracies(
    votes: np.ndarray, known_labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on votes of 1, -1 or 0 (abstain). Accuracies are clipped to at least 0.5."""
    has_votes = votes.any(axis=1)
    votes = votes[has_votes]
    known_labels = known_labels[has_votes]
    counts = counts[has_votes]
    model = LabelModel(_PRIOR_POSITIVE_RATE, np.full(votes.shape[1], _PRIOR_ACCURACY))
    while True:
        posterior = model.posterior(votes, known_labels)
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracies = (expected_correct + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_WEIGHT
        )
        positive_rate = (counts @ posterior + _PRIOR_WEIGHT * _PRIOR_POSITIVE_RATE) / (
            counts.sum() + _PRIOR_WEIGHT
        )
        prev_model = model
        model = LabelModel(float(positive_rate), np.maximum(0.5, accuracies))
        if np.abs(np.append(*model) - np.append(*prev_model)).max() < _TOLERANCE:
            return model


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft `targets` with Newton's method, L2-regularised towards the `prior` weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ((weights - prior) ** 2).sum() / 2
        )

    weights = prior
    while True:
        probs = _sigmoid(features @ weights)
        grad = features.T @ (counts * (probs - targets)) + weights - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, grad)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step = step / 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
