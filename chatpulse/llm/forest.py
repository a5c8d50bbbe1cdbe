"""A small random forest for tables of numbers that fit one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, LEAF, CUTS = 40, 8, 4, 12


@dataclass
class Forest:
    """Nodes of all trees: `feature` is -1 at a leaf, whose `value` is the
    share of positive rows."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Mean share over the trees for each row."""
        at = np.tile(self.roots, (len(rows), 1))
        for _ in range(DEPTH):
            feature = self.feature[at]
            go = np.take_along_axis(rows, np.maximum(feature, 0), axis=1) <= self.cut[at]
            at = np.where(feature < 0, at, np.where(go, self.below[at], self.above[at]))
        return self.value[at].mean(axis=1)


def train(rows: np.ndarray, labels: np.ndarray, seed: int = 7) -> Forest:
    """Each tree sees a bootstrap sample, each split a few random features."""
    random = np.random.default_rng(seed)
    nodes: list[list] = []
    tried = max(1, round(rows.shape[1] ** 0.5))

    def grow(mine: np.ndarray, depth: int) -> int:
        node = len(nodes)
        nodes.append([-1, 0.0, node, node, float(labels[mine].mean())])
        if depth == DEPTH or len(mine) < 2 * LEAF or nodes[node][4] in (0.0, 1.0):
            return node
        best = (np.inf, 0, 0.0)
        for feature in random.choice(rows.shape[1], tried, replace=False):
            values, y = rows[mine, feature], labels[mine]
            for cut in np.unique(random.choice(values, CUTS)):
                low = values <= cut
                n, ones = low.sum(), y[low].sum()
                if LEAF <= n <= len(mine) - LEAF:
                    more, rest = len(mine) - n, y.sum() - ones
                    impurity = ones * (n - ones) / n + rest * (more - rest) / more
                    best = min(best, (impurity, int(feature), float(cut)))
        if best[0] < np.inf:
            low = rows[mine, best[1]] <= best[2]
            nodes[node][:4] = best[1], best[2], grow(mine[low], depth + 1), grow(mine[~low], depth + 1)
        return node

    roots = [grow(random.integers(0, len(rows), len(rows)), 0) for _ in range(TREES)]
    return Forest(np.array(roots), *(np.array(x) for x in zip(*nodes)))
