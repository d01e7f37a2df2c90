"""A small gradient-boosted tree classifier for features measured on one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth; nodes are numbered as in a heap."""

    base: float
    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, above, value in zip(self.feature, self.above, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(value).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += value[node - len(feature)]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32, ridge: float = 1.0) -> Trees:
    """Fit ``y`` (0 or 1) by trees on binned features, each one correcting those before."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, col, "left") for c, col in zip(cuts, x.T)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    out = Trees(float(np.log(share / (1 - share))), *(np.zeros((trees, n), t) for n, t in ((2**depth - 1, np.int64), (2**depth - 1, float), (2**depth, float))))
    score = np.full(len(x), out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            out.above[t, first : first + count] = np.inf
            chosen = np.zeros(count, np.int64)
            at_bin = np.full(count, bins + 1)
            for f, cut in enumerate(cuts):
                cell = (node - first) * (bins + 1) + binned[:, f]
                g = np.cumsum(np.bincount(cell, slope, count * (bins + 1)).reshape(count, -1), 1)
                h = np.cumsum(np.bincount(cell, curve, count * (bins + 1)).reshape(count, -1), 1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(cut)]
                k = gain.argmax(1)
                top = gain[np.arange(count), k]
                better = top > best
                best[better], chosen[better], at_bin[better] = top[better], f, k[better]
                out.above[t, first : first + count][better] = cut[k[better]]
            out.feature[t, first : first + count] = chosen
            node = 2 * node + 1 + (binned[np.arange(len(x)), chosen[node - first]] > at_bin[node - first])
        leaf = node - (2**depth - 1)
        out.value[t] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + ridge)
        score += out.value[t][leaf]
    return out
