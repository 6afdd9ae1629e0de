"""Gradient-boosted trees on histograms, for binary labels.

Every tree is complete, so it flattens into arrays by node number and a whole
batch walks down all levels with a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``features`` and ``cuts`` by tree and node, ``leaves`` by tree and leaf."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Chances of label 1."""
        rows = np.arange(len(values))
        total = np.full(len(values), self.base)
        depth = self.leaves.shape[1].bit_length() - 1
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(values), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (values[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, damping: float = 1.0, least: int = 5) -> Trees:
    """Learn from rows of ``values``; one label only gives its constant chance."""
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    base = float(np.log(share / (1 - share)))
    inner, count = 2 ** depth - 1, values.shape[1] if values.ndim == 2 else 1
    shape = (trees, inner)
    model = Trees(base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((trees, inner + 1)))
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(count)]
    binned = np.stack([np.searchsorted(e, values[:, f]) for f, e in enumerate(edges)])
    total = np.full(len(labels), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slopes, curves = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            gains = np.zeros((width, count, bins))
            for f in range(count):
                place = (node - first) * bins + binned[f]
                g, h, n = (np.bincount(place, w, width * bins).reshape(width, bins).cumsum(axis=1)
                           for w in (slopes, curves, None))
                gain = (g ** 2 / (h + damping) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + damping)
                        - g[:, -1:] ** 2 / (h[:, -1:] + damping))
                gains[:, f] = np.where((n >= least) & (n[:, -1:] - n >= least), gain, 0)
            best = gains.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                f, b = divmod(int(best[k]), bins)
                if gains[k, f, b] > 1e-9:
                    model.features[tree, first + k], model.cuts[tree, first + k] = f, edges[f][b]
            chosen = model.features[tree, node]
            node = 2 * node + 1 + (values[np.arange(len(node)), chosen] > model.cuts[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slopes, curves))
        model.leaves[tree] = rate * g / (h + damping)
        total += model.leaves[tree, leaf]
    return model
