"""Small gradient-boosted decision trees for two classes."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """`trees` hold rows of (feature, threshold) per level-order node and a
    value per leaf; all have the same `depth`."""

    prior: float
    depth: int
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        for features, thresholds, values in self.trees:
            node = np.zeros(len(x), dtype=int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += values[node - len(features)]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, count: int = 25, depth: int = 3, rate: float = 0.3, cuts: int = 16) -> BoostedTrees:
    """Logistic loss, second-order splits over quantiles of each feature."""
    share = np.clip(y.mean(), 0.02, 0.98)
    model = BoostedTrees(float(np.log(share / (1 - share))), depth)
    grid = [np.unique(np.quantile(column, np.linspace(0, 1, cuts + 1)[:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(grid, x.T, strict=True)], axis=1)
    inner = 2**depth - 1
    odds = np.full(len(x), model.prior)
    for _ in range(count):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        features, thresholds, node = np.zeros(inner, dtype=int), np.full(inner, np.inf), np.zeros(len(x), dtype=int)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = 1e-6
            for f, cut in enumerate(grid):
                if not len(rows):
                    break
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(cut) + 1))
                h = np.cumsum(np.bincount(binned[rows, f], bend[rows], len(cut) + 1))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if len(cut) and gain[:-1].max() > best:
                    best, at = gain[:-1].max(), int(gain[:-1].argmax())
                    features[n], thresholds[n] = f, cut[at]
            node[rows] = 2 * n + 1 + (x[rows, features[n]] > thresholds[n])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        odds = odds + values[leaf]
        model.trees.append((features, thresholds, values))
    return model
