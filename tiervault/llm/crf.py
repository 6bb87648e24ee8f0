"""A linear-chain conditional random field with two labels, for many sequences at once.

Each item has a row of features; label 1 is favoured by ``features @ weights``, and ``moves[i, j]``
scores label j following label i. Sums over label 0 and 1 are kept as odds, which turns the
forward and backward passes into one short formula per position, applied to all sequences that
are long enough. Sequences are given by ``bounds``: sequence k holds items bounds[k]:bounds[k + 1].
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LIMIT = 30.0


class _Steps:
    """The items at position 0, 1, 2, ... of all sequences that reach it."""

    def __init__(self, bounds: np.ndarray):
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        self.first = bounds[:-1][order]
        longest = int(lengths.max()) if len(lengths) else 0
        self.active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
        self.last = (bounds[1:] - 1)[lengths > 0]

    def forward(self):
        for t, n in enumerate(self.active):
            yield t, self.first[:n] + t

    def backward(self):
        for t in range(len(self.active) - 2, -1, -1):
            yield self.first[: self.active[t + 1]] + t


@dataclass(frozen=True)
class LinearChain:
    weights: np.ndarray
    moves: np.ndarray

    def _unary(self, features: np.ndarray) -> np.ndarray:
        return np.clip(features @ self.weights, -_LIMIT, _LIMIT)

    def _odds(self, features: np.ndarray, steps: _Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own, m = np.exp(self._unary(features)), np.exp(self.moves)
        before, after = np.ones(len(own)), np.ones(len(own))
        for t, at in steps.forward():
            if t == 0:
                before[at] = own[at]
            else:
                last = before[at - 1]
                before[at] = own[at] * (m[0, 1] + m[1, 1] * last) / (m[0, 0] + m[1, 0] * last)
        for at in steps.backward():
            following = own[at + 1] * after[at + 1]
            after[at] = (m[1, 0] + m[1, 1] * following) / (m[0, 0] + m[0, 1] * following)
        return own, before, after

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each item's probability of label 1, given its whole sequence."""
        _, before, after = self._odds(features, _Steps(bounds))
        odds = before * after
        return odds / (1 + odds)

    def best_labels(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest labels of each sequence as a whole (Viterbi); ties go to label 0."""
        own, m, steps = self._unary(features), self.moves, _Steps(bounds)
        lead = np.zeros(len(own))
        from_one = np.zeros((len(own), 2), bool)
        for t, at in steps.forward():
            if t == 0:
                lead[at] = own[at]
                continue
            last = lead[at - 1]
            to = [np.maximum(m[0, j], m[1, j] + last) for j in (0, 1)]
            for j in (0, 1):
                from_one[at, j] = m[1, j] + last > m[0, j]
            lead[at] = own[at] + to[1] - to[0]
        labels = np.zeros(len(own), np.int64)
        labels[steps.last] = lead[steps.last] > 0
        for at in steps.backward():
            labels[at] = from_one[at + 1, labels[at + 1]]
        return labels


def fit_chain(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, shrink: float = 1e-3
) -> LinearChain:
    """Maximise the labels' likelihood by gradient steps (Adam), with weights held small."""
    steps, k = _Steps(bounds), features.shape[1]
    inner = np.setdiff1d(np.arange(len(labels)), steps.last)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner], labels[inner + 1]), 1)
    theta, mean, square = np.zeros(k + 4), np.zeros(k + 4), np.zeros(k + 4)
    for step in range(1, rounds + 1):
        model = LinearChain(theta[:k], theta[k:].reshape(2, 2))
        own, before, after = model._odds(features, steps)
        odds = before * after
        gradient = np.empty(k + 4)
        gradient[:k] = features.T @ (labels - odds / (1 + odds))
        m, left, right = np.exp(model.moves), before[inner], own[inner + 1] * after[inner + 1]
        pairs = np.stack([np.full(len(inner), m[0, 0]), m[0, 1] * right, m[1, 0] * left, m[1, 1] * left * right])
        gradient[k:] = seen.ravel() - (pairs / np.maximum(pairs.sum(axis=0), 1e-300)).sum(axis=1)
        gradient = gradient / max(1, len(labels)) - shrink * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LinearChain(theta[:k], theta[k:].reshape(2, 2))
