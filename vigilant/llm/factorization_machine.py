"""A factorization machine for sparse yes-or-no terms and binary labels.

Besides a weight per term it learns a short vector per term, whose products
weigh pairs of terms: an insult next to the mention of a group can count for
more than the two apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FactorizationMachine:
    """Term 0 .. n-1 have ``weights`` and rows of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _sums(self, rows: np.ndarray, terms: np.ndarray, count: int):
        met = np.stack([np.bincount(rows, f[terms], count) for f in self.factors.T], axis=1)
        own = np.bincount(rows, (self.factors ** 2).sum(axis=1)[terms], count)
        linear = np.bincount(rows, self.weights[terms], count)
        return met, self.bias + linear + ((met ** 2).sum(axis=1) - own) / 2

    def scores(self, rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        """Chances of label 1 of ``count`` rows; ``terms[i]`` occurs in ``rows[i]``."""
        return 1 / (1 + np.exp(-np.clip(self._sums(rows, terms, count)[1], -30, 30)))


def fit(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, size: int, factors: int = 4,
        steps: int = 150, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Learn ``size`` terms by Adam on the whole sample."""
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    start = np.random.default_rng(0).normal(0, 0.01, (size, factors))
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size), start)
    if not len(labels):
        return model
    values = np.concatenate([[model.bias], model.weights, start.ravel()])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        met, total = model._sums(rows, terms, len(labels))
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / len(labels)
        each = error[rows]
        pairs = np.stack([np.bincount(terms, each * (met[rows, k] - model.factors[terms, k]), size)
                          for k in range(factors)], axis=1)
        slope = np.concatenate([[error.sum()], np.bincount(terms, each, size), pairs.ravel()])
        slope[1:] += decay * values[1:] / len(labels) ** 0.5
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        model = FactorizationMachine(float(values[0]), values[1:size + 1], values[size + 1:].reshape(size, -1))
    return model
