"""Gradient-boosted trees for a 0/1 label, kept as flat numpy node arrays.

All trees are complete binary trees of one depth: node k has the children 2k+1 and 2k+2, so a
forest is three arrays and scoring walks every row through every tree at once. A feature can be
constrained to raise (+1) or to lower (-1) the score only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a row goes right when its value is above
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``; NaN goes left."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3,
                      rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> BoostedTrees:
    """Fit on rows ``x`` and labels ``y`` in 0/1; without both labels every score is the label's share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not 0 < y.sum() < len(y):
        return BoostedTrees(feature, threshold, value, base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            low, high = bounds[k]
            best = _best_split(binned[:, rows], gradient[rows], weight[rows], monotone, bins, penalty, low, high)
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            if best is None:
                node[rows] = 2 * k + 1
                continue
            f, cut, left, right = best
            feature[t, k], threshold[t, k] = f, edges[f][cut]
            node[rows] = 2 * k + 1 + (binned[f, rows] > cut)
            middle = (left + right) / 2
            if monotone[f]:
                parts = [(low, middle), (middle, high)][::monotone[f]]
                bounds[2 * k + 1], bounds[2 * k + 2] = parts
        for leaf in range(inner + 1):
            rows = node == inner + leaf
            value[t, leaf] = rate * np.clip(gradient[rows].sum() / (weight[rows].sum() + penalty), *bounds[inner + leaf])
        total += value[t, node - inner]
    return BoostedTrees(feature, threshold, value, base)


def _best_split(binned, gradient, weight, monotone, bins, penalty, low, high):
    """(feature, last bin of the left side, value left, value right) with the largest gain, or None."""
    best, gain = None, 1e-6
    whole = gradient.sum() ** 2 / (weight.sum() + penalty)
    for f, column in enumerate(binned):
        g = np.cumsum(np.bincount(column, gradient, minlength=bins))
        h = np.cumsum(np.bincount(column, weight, minlength=bins))
        n = np.cumsum(np.bincount(column, minlength=bins))
        left = np.clip(g / (h + penalty), low, high)
        right = np.clip((g[-1] - g) / (h[-1] - h + penalty), low, high)
        gains = g ** 2 / (h + penalty) + (g[-1] - g) ** 2 / (h[-1] - h + penalty) - whole
        gains[(n == 0) | (n == n[-1]) | (monotone[f] * (right - left) < 0)] = 0
        cut = int(np.argmax(gains))
        if gains[cut] > gain:
            best, gain = (f, cut, left[cut], right[cut]), gains[cut]
    return best
