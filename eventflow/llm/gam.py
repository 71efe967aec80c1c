"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Every feature is cut into bins.  In each round, each feature in turn gets a
shallow tree (one split or two) fitted to what the model still misses; the trees of a
feature add up to one value per bin.  The pairs of features with most left to
explain get tables over both their bins in the same way.  A score is then a
sum of table look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]                  # upper bin edges of each feature
    base: float
    tables: list[np.ndarray]                 # one value per bin
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for i, j, table in self.pairs:
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gg, ww = gradient.sum(), weight.sum()
    if not len(g):
        return 0.0, 0
    gain = g**2 / (w + 1) + (gg - g)**2 / (ww - w + 1) - gg**2 / (ww + 1)
    gain[(w < least) | (ww - w < least)] = 0
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """Values per bin of a tree with up to three leaves."""
    leaves = [(0, len(gradient))]
    for _ in range(2):
        cuts = [_best_cut(gradient[a:b], weight[a:b], least) for a, b in leaves]
        best = int(np.argmax([gain for gain, _ in cuts]))
        if cuts[best][0] <= 0:
            break
        a, b = leaves.pop(best)
        leaves += [(a, a + cuts[best][1]), (a + cuts[best][1], b)]
    values = np.zeros(len(gradient))
    for a, b in leaves:
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return values


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, max_bins: int = 32,
        n_pairs: int = 6, pair_rounds: int = 40) -> AdditiveModel:
    """Fit labels 0 and 1; without rows, or with one label only, the score is constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    cuts = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, j], cuts)) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(edges, base, [np.zeros(len(e) + 1) for e in edges], [])
    if len(np.unique(y)) < 2:
        return model
    b, total, least = model.bins(x), np.full(len(y), base), 0.5

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, w = left()
            step = rate * _tree(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], w, len(table)), least)
            table += step
            total += step[b[:, j]]
    # Coarse quadrants show which pairs explain what single features do not.
    g, w = left()
    gains = []
    for i in range(x.shape[1]):
        for j in range(i):
            cell = 2 * (b[:, i] > np.median(b[:, i])) + (b[:, j] > np.median(b[:, j]))
            gains.append((float((np.bincount(cell, g, 4)**2 / (np.bincount(cell, w, 4) + 1)).sum()), i, j))
    for _, i, j in sorted(gains, reverse=True)[:n_pairs]:
        shape = (len(model.tables[i]), len(model.tables[j]))
        table, cell = np.zeros(shape), b[:, i] * shape[1] + b[:, j]
        for _ in range(pair_rounds):
            g, w = left()
            gg, ww = (np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, w))
            # The cut of the first feature that lets the second explain most on its two sides.
            cut = max(range(1, max(2, shape[0])), key=lambda c: sum(
                _best_cut(gg[side].sum(axis=0), ww[side].sum(axis=0), least)[0] for side in (slice(0, c), slice(c, None))))
            step = np.zeros(shape)
            for side in (slice(0, cut), slice(cut, None)):
                step[side] = rate * _tree(gg[side].sum(axis=0), ww[side].sum(axis=0), least)
            table += step
            total += step.ravel()[cell]
        model.pairs.append((i, j, table))
    return model
