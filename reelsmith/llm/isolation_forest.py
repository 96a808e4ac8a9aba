"""An isolation forest: rows that few random splits set apart are unusual."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a random search tree of ``n`` rows ends."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, 0)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays, one row per tree; a node's children are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray  # path length of rows that end in the node
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1 per row, higher where fewer splits isolate it."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            inner = feature[node] >= 0
            while inner.any():
                down = 2 * node + 1 + (rows[every, feature[node]] >= cut[node])
                node = np.where(inner, down, node)
                inner = feature[node] >= 0
            total += path[node]
        return 2 ** (-total / len(self.feature) / self.usual)


def grow_forest(rows: np.ndarray, trees: int = 100, tree_rows: int = 32, seed: int = 0) -> IsolationForest:
    """Split small random samples of ``rows`` at random until each row stands alone."""
    rng = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
    nodes = 2 ** (depth + 1) - 1
    feature = np.full((trees, nodes), -1)
    cut, path = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees):
        waiting = [(0, 0, rows[rng.choice(len(rows), tree_rows, replace=False)])]
        while waiting:
            node, level, own = waiting.pop()
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                path[t, node] = level + _usual_path(len(own))
                continue
            feature[t, node] = f = rng.choice(varied)
            cut[t, node] = at = low[f] + (high[f] - low[f]) * (1 - rng.random())
            right = own[:, f] >= at
            waiting += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return IsolationForest(feature, cut, path, float(_usual_path(max(tree_rows, 2))))
