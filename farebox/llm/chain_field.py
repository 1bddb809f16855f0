"""A linear-chain conditional random field with two labels, trained and decoded with numpy."""

from __future__ import annotations

from collections import Counter

import numpy as np


class ChainField:
    """Labels 0 and 1 along a chain of items, each with a set of named features.

    ``weights`` maps a feature to what it adds to the score of label 1;
    ``steps[a][b]`` scores label ``b`` after label ``a``.
    """

    def __init__(self, weights: dict[str, float], steps: list[list[float]]):
        self.weights, self.steps = weights, steps

    def decode(self, chain: list[set[str]]) -> list[int]:
        """The best labels of one chain, by the Viterbi algorithm."""
        back, best, get = [], (0.0, 0.0), self.weights.get
        steps = self.steps if chain else [[0.0, 0.0]] * 2
        for place, features in enumerate(chain):
            own = sum(get(f, 0.0) for f in features)
            ways = [[best[a] + (steps[a][b] if place else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(w[1] > w[0]) for w in ways])
            best = (max(ways[0]), max(ways[1]) + own)
        labels = [int(best[1] > best[0])] if chain else []
        for pointers in reversed(back[1:]):
            labels.append(pointers[labels[-1]])
        return labels[::-1]


def _expected(own: np.ndarray, steps: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of label 1 at each place, and expected steps, over chains padded to one length."""
    chains, length = own.shape
    score = np.stack([np.zeros_like(own), own], axis=2)
    ahead, behind = np.zeros((chains, length, 2)), np.zeros((chains, length, 2))
    ahead[:, 0] = score[:, 0]
    for t in range(1, length):
        way = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + score[:, t]
        ahead[:, t] = np.where(inside[:, t, None], way, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        way = np.logaddexp.reduce(steps + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(inside[:, t + 1, None], way, 0.0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
    one = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total)
    pair = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, :, None, None]
    return one * inside, (np.exp(pair) * inside[:, 1:, None, None]).sum(axis=(0, 1))


def fit_chain_field(
    chains: list[list[set[str]]], labels: list[list[int]], least: int = 3, rounds: int = 100, decay: float = 1e-3
) -> ChainField:
    """Fit by gradient ascent on the likelihood of the labels, with a penalty on large weights.

    Features of fewer than ``least`` items are left out.
    """
    kept = [(c, y) for c, y in zip(chains, labels) if c]
    if not kept:
        return ChainField({}, [[0.0, 0.0], [0.0, 0.0]])
    seen = Counter(f for c, _ in kept for item in c for f in item)
    names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= least))}
    length = max(len(c) for c, _ in kept)
    inside = np.array([[t < len(c) for t in range(length)] for c, _ in kept])
    truth = np.array([y + [0] * (length - len(y)) for _, y in kept], float)
    present = np.zeros((int(inside.sum()), len(names)), np.float32)
    for row, item in enumerate(item for c, _ in kept for item in c):
        present[row, [names[f] for f in item if f in names]] = 1
    real = np.zeros((2, 2))
    for _, y in kept:
        np.add.at(real, (y[:-1], y[1:]), 1)

    theta = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        own = np.zeros(inside.shape)
        own[inside] = present @ theta[:-4]
        one, steps = _expected(own, theta[-4:].reshape(2, 2), inside)
        slope = np.concatenate([present.T @ (truth - one)[inside], (real - steps).ravel()]) / inside.sum() - decay * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainField(dict(zip(names, theta[:-4].tolist())), theta[-4:].reshape(2, 2).tolist())
