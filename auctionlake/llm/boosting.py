"""Histogram gradient-boosted trees in numpy: fitting on a bounded sample, scoring in bulk."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees of one depth, flattened into arrays (tree, node).

    Node n has children 2n+1 and 2n+2; a row goes right where its feature exceeds the
    threshold. Nodes that were not split send every row left.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, everyone = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1] < inner:
                node = 2 * node + 1 + (rows[everyone, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, min_weight: float = 3.0, penalty: float = 1.0,
) -> Trees:
    """Fit by log loss. Features are cut at quantiles into ``bins``; each level of a tree is
    found from histograms of gradients over all its nodes at once. With labels of one kind
    only, or none, the trees are empty and every score is that label's smoothed share."""
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    if n == 0 or labels.min() == labels.max():
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = [np.unique(np.quantile(column, np.arange(1, bins) / bins, method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    total = np.full(n, start)
    features, thresholds, values = [], [], []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape = (nodes, width, bins)
            g = np.bincount(cell.ravel(), np.repeat(slope, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell.ravel(), np.repeat(bend, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < min_weight) | (all_h - h < min_weight)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for at in np.flatnonzero(gain.reshape(nodes, -1).max(axis=1) > 1e-9):
                column, cut = divmod(int(best[at]), bins)
                if cut < len(cuts[column]):
                    feature[first + at], threshold[first + at] = column, cuts[column][cut]
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, slope, leaves) / (np.bincount(at, bend, leaves) + penalty)
        total += leaf[at]
        features.append(feature), thresholds.append(threshold), values.append(leaf)
    return Trees(start, np.array(features), np.array(thresholds), np.array(values))
