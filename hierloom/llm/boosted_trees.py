"""Gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees, one row each: the feature and threshold of every inner node, the value of every leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            at = np.zeros(len(x), dtype=np.int64)
            while at[0] < len(feature):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += value[at - len(feature)]
        return total

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
        """Newton boosting of the logistic loss over quantile bins of every feature."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T)], axis=1)
        share = np.clip(y.mean(), 0.01, 0.99)
        odds, start = np.full(len(x), np.log(share / (1 - share))), float(np.log(share / (1 - share)))
        inner = 2**depth - 1
        features, thresholds = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
        values = np.zeros((trees, inner + 1))
        for tree in range(trees):
            p = 1 / (1 + np.exp(-odds))
            gradient, weight = y - p, p * (1 - p)
            at = np.zeros(len(x), dtype=np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best = np.zeros(width)
                for f, cut in enumerate(cuts):
                    key = (at - first) * bins + binned[:, f]
                    g = np.bincount(key, gradient, width * bins).reshape(width, bins).cumsum(axis=1)
                    h = np.bincount(key, weight, width * bins).reshape(width, bins).cumsum(axis=1)
                    g_all, h_all = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                    gain = gain[:, : len(cut)]
                    if gain.size:
                        top = gain.argmax(axis=1)
                        better = gain.max(axis=1) > best + 1e-9
                        nodes = first + np.flatnonzero(better)
                        best[better] = gain.max(axis=1)[better]
                        features[tree, nodes], thresholds[tree, nodes] = f, cut[top[better]]
                at = 2 * at + 1 + (x[np.arange(len(x)), features[tree][at]] > thresholds[tree][at])
            leaf = at - inner
            values[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
            odds += values[tree][leaf]
        return cls(features, thresholds, values, start)
