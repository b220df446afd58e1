"""A linear-chain conditional random field (CRF) that labels each line as content or boilerplate.

A label sequence's score is the weighted feature sum of its content lines, minus a penalty per label change.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LineCrf:
    """CRF parameters: one weight per line feature and a transition penalty for changing label."""

    weights: tuple[float, ...]
    switch_cost: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence of lines, returning True for content. Ties resolve to content.

        With two labels, it is enough to track the score margin between the best paths ending in each label.
        """
        margins = (features @ self.weights).tolist()
        cost = self.switch_cost
        labels = [True] * len(margins)
        for start, stop in pairwise(offsets.tolist()):
            for line in range(start + 1, stop):
                margins[line] += max(margins[line - 1], -cost) - max(
                    margins[line - 1] - cost, 0.0
                )
            transition_bias = 0.0
            for line in reversed(range(start, stop)):
                labels[line] = margins[line] + transition_bias >= 0
                transition_bias = cost if labels[line] else -cost
        return np.array(labels, bool)

    def refit(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> LineCrf:
        """Fit the MAP estimate to labelled sequences with BFGS, using a Gaussian prior centred on this model.

        ``features`` has shape (sequences, lines, features) and ``labels`` has shape (sequences, lines).
        """
        prior = np.array([*self.weights, self.switch_cost])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, grad = negative_log_likelihood(params, features, labels)
            return loss + l2_penalty * np.sum(
                (params - prior) ** 2
            ) / 2, grad + l2_penalty * (params - prior)

        params, identity = prior, np.eye(len(prior))
        inv_hessian = identity / l2_penalty
        loss, grad = objective(params)
        for _ in range(_MAX_ITERATIONS):
            step = -inv_hessian @ grad
            step /= max(1.0, np.linalg.norm(step))
            while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
                step /= 2
            improvement = loss - trial[0]
            grad_delta = trial[1] - grad
            params, (loss, grad) = params + step, trial
            if improvement < _CONVERGENCE_TOLERANCE:
                break
            projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
            inv_hessian = projection @ inv_hessian @ projection.T + np.outer(
                step, step
            ) / (step @ grad_delta)
        return LineCrf(tuple(params[:-1].tolist()), float(params[-1]))


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient with forward-backward. ``params`` holds the weights, then the switch cost."""
    scores = (features @ params[:-1]).T
    cost = params[-1]
    emissions = np.stack([np.zeros_like(scores), scores], axis=1)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for line in range(1, len(emissions)):
        forward[line] += np.logaddexp(forward[line - 1], forward[line - 1, ::-1] - cost)
        next_scores = emissions[-line] + backward[-line]
        backward[-line - 1] = np.logaddexp(next_scores, next_scores[::-1] - cost)
    log_partition = np.logaddexp(*forward[-1])

    content_probs = np.exp(forward[:, 1] + backward[:, 1] - log_partition).T
    expected_switches = np.exp(
        forward[:-1, ::-1] - cost + (emissions + backward)[1:] - log_partition
    ).sum()
    observed_switches = np.count_nonzero(labels[:, 1:] != labels[:, :-1])
    loss = log_partition.sum() - scores.T[labels].sum() + cost * observed_switches
    return loss, np.append(
        np.tensordot(content_probs - labels, features, 2),
        observed_switches - expected_switches,
    )
