"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

A label sequence's score is the sum of the feature scores at positions labelled 1, minus a
transition cost for each label change. Sequences are concatenated and processed as one batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from wayclock.llm.batches import lengths_to_offsets

_LBFGS_HISTORY_SIZE = 20


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _non_initial_positions(lengths: np.ndarray) -> np.ndarray:
    """Return all positions except the first of each sequence."""
    return np.delete(np.arange(lengths.sum()), lengths_to_offsets(lengths)[:-1])


def _forward_backward_messages(
    scores: np.ndarray, lengths: np.ndarray, transition_cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages into each position, as log odds of label 1."""
    length_order = np.argsort(-lengths)
    offsets = lengths_to_offsets(lengths)
    # The backward pass is a forward pass over the reversed sequences, so both share one loop.
    bidirectional_scores = np.concatenate([scores, scores[::-1]])
    starts = np.column_stack([offsets[:-1], len(bidirectional_scores) - offsets[1:]])[
        length_order
    ].ravel()
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))
    messages = np.zeros(len(bidirectional_scores))
    for step in range(1, len(n_active) - 1):
        positions = starts[: 2 * n_active[step]] + step
        log_odds = messages[positions - 1] + bidirectional_scores[positions - 1]
        messages[positions] = np.logaddexp(log_odds, -transition_cost) - np.logaddexp(
            log_odds - transition_cost, 0
        )
    return messages[: len(scores)], messages[len(scores) :][::-1]


def _minimise_lbfgs(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Run L-BFGS on a strictly convex `objective` that returns its value and gradient."""
    value, gradient = objective(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if -gradient @ direction < 1e-9:
            break
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        x, (value, gradient) = x + direction, trial
    return x


def log_loss(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood and its gradient in (weights, bias, transition cost)."""
    weights, (bias, transition_cost) = parameters[:-2], parameters[-2:]
    positions = _non_initial_positions(lengths)
    scores = features @ weights + bias
    forward, backward = _forward_backward_messages(scores, lengths, transition_cost)
    forward_scores = scores + forward
    backward_scores = scores + backward

    left = forward_scores[positions - 1]
    right = backward_scores[positions]
    final_scores = forward_scores[np.cumsum(lengths) - 1]
    log_partition = (
        np.logaddexp(0, left - transition_cost).sum()
        + np.logaddexp(0, final_scores).sum()
    )
    n_changes = np.count_nonzero(labels[positions] != labels[positions - 1])
    change_probs = _sigmoid(
        np.logaddexp(left, right) - transition_cost - np.logaddexp(0, left + right)
    )

    residuals = _sigmoid(forward_scores + backward) - labels
    gradient = np.append(
        residuals @ features, [residuals.sum(), n_changes - change_probs.sum()]
    )
    return log_partition - scores @ labels + transition_cost * n_changes, gradient


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    change_cost: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
        max_iter: int = 100,
    ) -> Self:
        """Fit by maximum likelihood, with L2 regularisation on the standardised weights."""
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.02)
        scaled_features = (features - mean) / std

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = log_loss(params, scaled_features, labels, lengths)
            loss = loss + l2_penalty * (params @ params) / 2
            gradient = gradient + l2_penalty * params
            return loss / len(labels), gradient / len(labels)

        fitted_params = _minimise_lbfgs(objective, np.zeros(len(mean) + 2), max_iter)
        weights = fitted_params[:-2] / std
        return cls(weights, fitted_params[-2] - mean @ weights, fitted_params[-1])

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return P(label = 1) per position using forward-backward. Sequences must be non-empty."""
        scores = features @ self.weights + self.bias
        return _sigmoid(
            scores + sum(_forward_backward_messages(scores, lengths, self.change_cost))
        )
