"""A generalised additive model with pairwise interactions, as lookup tables.

Every feature is cut into bins. Training goes round the features again and
again; each turn fits a shallow tree to what the model still gets wrong along
one feature and adds a part of it to that feature's table. Pairs of features
that explain most of the rest get tables of their own in the same way. A score
is the sum of the table entries for a row's bins.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np


def fitted_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Leaf value for every cell of a histogram with one axis or more, and the gain over no split."""
    def gain(g, w):
        return g * g / (w + ridge)

    g, w = gradient.sum(), weight.sum()
    best, found = 1e-9, None
    if depth:
        for axis in range(gradient.ndim):
            rest = tuple(a for a in range(gradient.ndim) if a != axis)
            left_g = gradient.sum(axis=rest).cumsum()[:-1]
            left_w = weight.sum(axis=rest).cumsum()[:-1]
            if len(left_g):
                gains = gain(left_g, left_w) + gain(g - left_g, w - left_w) - gain(g, w)
                cut = int(gains.argmax())
                if gains[cut] > best:
                    best, found = gains[cut], (axis, cut + 1)
    if not found:
        return np.full(gradient.shape, g / (w + ridge)), 0.0
    axis, cut = found
    halves = [fitted_tree(*half, depth - 1, ridge)
              for half in zip(np.split(gradient, [cut], axis), np.split(weight, [cut], axis))]
    return np.concatenate([values for values, _ in halves], axis), best + sum(more for _, more in halves)


class AdditiveModel:
    """Probability of label 1 from numeric features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, bins: int = 32, pairs: int = 6, rounds: int = 120,
                 rate: float = 0.2):
        count = features.shape[1]
        steps = np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(f, steps)) if len(f) else np.zeros(0) for f in features.T]
        self.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.tables = {(f,): np.zeros(len(self.edges[f]) + 1) for f in range(count)}
        if not len(labels):
            return
        places = self.places(features)
        total = np.full(len(labels), self.start)

        def histograms(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            shape = tuple(len(self.edges[f]) + 1 for f in term)
            cells = np.ravel_multi_index([places[f] for f in term], shape)
            chance = 1 / (1 + np.exp(-total))
            size = int(np.prod(shape))
            return (cells, np.bincount(cells, labels - chance, size).reshape(shape),
                    np.bincount(cells, chance * (1 - chance), size).reshape(shape))

        def boost(terms: list[tuple[int, ...]]) -> None:
            for _ in range(rounds):
                for term in terms:
                    cells, gradient, weight = histograms(term)
                    values = rate * fitted_tree(gradient, weight, depth=2)[0]
                    self.tables[term] += values
                    total[:] += values.ravel()[cells]

        boost(list(self.tables))
        gains = {term: fitted_tree(*histograms(term)[1:], depth=2)[1] for term in combinations(range(count), 2)}
        chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
        self.tables |= {term: np.zeros([len(self.edges[f]) + 1 for f in term]) for term in chosen}
        boost(chosen)

    def places(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, features.T)]

    def score(self, features: np.ndarray) -> np.ndarray:
        places = self.places(features)
        total = np.full(len(features), self.start)
        for term, table in self.tables.items():
            total += table[tuple(places[f] for f in term)]
        return 1 / (1 + np.exp(-total))
