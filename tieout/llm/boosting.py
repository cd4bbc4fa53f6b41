"""Histogram gradient-boosted trees in numpy, for binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Perfect binary trees of one depth as flat arrays.

    Node ``i`` of a tree has children ``2i+1`` and ``2i+2``; a row goes right
    when ``x[feature] > cut``.  A node that did not split has an infinite cut.
    """

    base: float
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row, all rows moving down a tree at once."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += leaf[at - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
        bins: int = 64, smooth: float = 1.0, least: int = 10) -> Trees:
    """Fit by Newton steps on the logistic loss; each split is the best gain over feature histograms.

    With no rows the model scores 0.5 everywhere, with one class near that class.
    """
    n, width = x.shape
    base = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    inner = 2**depth - 1
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.empty(0)
            for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)]) if n else None
    total = np.full(n, base)
    found = []
    for _ in range(trees if n else 0):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        at = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            local = (at - first) * bins
            best = np.full(nodes, 1e-6)
            for j in range(width):
                key = local + binned[j]
                g, h, c = (np.bincount(key, w, nodes * bins).reshape(nodes, bins).cumsum(1)
                           for w in (grad, hess, None))
                gain = (g**2 / (h + smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth)
                        - g[:, -1:] ** 2 / (h[:, -1:] + smooth))
                gain[(c < least) | (c[:, -1:] - c < least)] = 0
                top = gain.argmax(1)
                for node in np.flatnonzero(gain[np.arange(nodes), top] > best):
                    best[node] = gain[node, top[node]]
                    feature[first + node], cut[first + node] = j, cuts[j][top[node]]
            at = 2 * at + 1 + (x[np.arange(n), feature[at]] > cut[at])
        slot = at - inner
        leaf = rate * np.bincount(slot, grad, 2**depth) / (np.bincount(slot, hess, 2**depth) + smooth)
        total += leaf[slot]
        found.append((feature, cut, leaf))
    parts = [np.array(a) for a in zip(*found, strict=True)] or [
        np.zeros((0, inner), dtype=np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1))]
    return Trees(base, depth, *parts)
