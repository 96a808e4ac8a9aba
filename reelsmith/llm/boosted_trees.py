"""Gradient-boosted trees for a yes-or-no question, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth; a node's children are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] >= cut[node])
            total += value[node - 2 ** self.depth + 1]
        return total


def fit_trees(rows: np.ndarray, yes: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit trees one after another to what the earlier ones got wrong (logistic loss)."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:], method="nearest")) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="right") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    bins = 34
    features, thresholds, values = [], [], []
    odds = np.zeros(n)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, weight = yes - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        feature, cut = np.zeros(2 ** depth - 1, dtype=np.int64), np.full(2 ** depth - 1, np.inf)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            sums = [np.bincount(cell.ravel(), np.repeat(v, width), count * width * bins).reshape(count, width, bins)
                    for v in (slope, weight)]
            left_g, left_h = (np.cumsum(s, axis=2) for s in sums)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1)
            for k in range(count):
                f, b = np.unravel_index(np.argmax(gain[k]), gain[k].shape)
                if gain[k, f, b] > 1e-6 and b < len(cuts[f]):
                    feature[first + k], cut[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] >= cut[node])
        leaf = node - 2 ** depth + 1
        value = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, weight, 2 ** depth) + 1)
        odds += value[leaf]
        features.append(feature)
        thresholds.append(cut)
        values.append(value)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(values), depth)
