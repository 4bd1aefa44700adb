"""Inference and training for linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trailspark.llm.arrays import lengths_to_offsets, concat_ranges

_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


class SequenceBatch(NamedTuple):
    """A batch of word sequences. Features are stored once per distinct word, as (`word`, `feature`) index pairs."""

    lengths: np.ndarray
    tokens: np.ndarray
    word: np.ndarray
    feature: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each token's feature weights into emission scores of shape (n_tokens, n_labels)."""
        word_scores = [
            np.bincount(self.word, label_weights[self.feature])
            for label_weights in weights
        ]
        return np.stack(word_scores, axis=1, dtype=np.float32).take(self.tokens, axis=0)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and expected transition counts.

    The computation is vectorised across sequences: tokens are packed in time-major order, longest sequence first.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_idx = step_offsets[concat_ranges(0, lengths)] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    steps = range(1, len(batch_sizes))

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return slices for the predecessors of this step's tokens and for the tokens themselves."""
        prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(exp_transitions), 1), scores.dtype)
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))

    forward = emissions / emissions.dot(ones)
    for prev, curr in map(get_step_slices, steps):
        unnormalised = forward[prev].dot(exp_transitions) * emissions[curr]
        np.divide(unnormalised, unnormalised.dot(ones), out=forward[curr])

    # Backward pass: reweight the forward probabilities by the ratio of the next step's marginal to its prediction.
    marginals = forward.copy()
    ratios = np.zeros_like(forward)
    predicted = forward.dot(exp_transitions)
    for prev, curr in map(get_step_slices, reversed(steps)):
        marginals[prev] *= np.divide(
            marginals[curr], predicted[prev], out=ratios[prev]
        ).dot(exp_transitions.T)
    marginals /= marginals.dot(ones)
    return marginals.take(packed_idx, axis=0), exp_transitions * forward.T.dot(ratios)


def train(
    batch: SequenceBatch,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    epochs: int,
) -> tuple[np.ndarray, ...]:
    """Fit feature weights and transition scores with AdaGrad, maximising L2-regularised conditional log-likelihood."""
    weights = np.zeros((n_labels, n_features), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    has_predecessor = concat_ranges(0, batch.lengths)[1:] > 0
    observed = np.zeros_like(transitions)
    np.add.at(observed, (labels[:-1][has_predecessor], labels[1:][has_predecessor]), 1)
    transitions += np.log((observed + 1) / (observed + 1).sum(axis=1, keepdims=True))

    grad_sq_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(epochs):
        marginals, expected = forward_backward(
            batch.scores(weights), batch.lengths, transitions
        )
        errors = (
            np.bincount(batch.tokens, (labels == label) - marginals[:, label])
            for label in range(n_labels)
        )
        weight_grad = np.stack(
            [
                np.bincount(batch.feature, error[batch.word], n_features)
                for error in errors
            ]
        )
        for params, grad, grad_sq_sum in zip(
            (weights, transitions), (weight_grad, observed - expected), grad_sq_sums
        ):
            grad -= _L2_PENALTY * params
            grad_sq_sum += grad**2
            params += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return weights, transitions
