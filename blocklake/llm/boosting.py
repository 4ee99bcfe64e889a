"""Gradient-boosted trees for two classes, kept as flat numpy node arrays.

Small by design: it fits a bounded sample in memory. A feature can be bound to
a direction, so that a larger value never raises (-1) or never lowers (+1) the
score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Nodes of all trees. Leaves have feature -1; children stand side by side."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray  # the right child is left + 1
    value: np.ndarray
    roots: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            while (inner := self.feature[at] >= 0).any():
                right = x[rows, self.feature[at]] > self.threshold[at]
                at = np.where(inner, self.left[at] + right, at)
            total += self.value[at]
        return total


def fit(
    x: np.ndarray,
    y: np.ndarray,
    directions: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
    bins: int = 64,
    least_rows: int = 20,
    smooth: float = 1.0,
) -> Trees:
    """Fit by second-order boosting of the logistic loss over binned features.

    ``directions`` has -1, 0 or +1 per feature. A bound feature splits only
    where the children's values are in order, and the children's subtrees stay
    on their side of the middle between them, which keeps the whole tree in order.
    """
    share = np.clip(y.mean() if len(y) else 1.0, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, value
    roots = []
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in x.T] if len(x) else []
    codes = [np.searchsorted(c, col) for c, col in zip(cuts, x.T)]  # code k: above cut k - 1, at most cut k
    margin = np.full(len(x), base)

    def best_split(rows, grad, hess, low, high):
        found = (1e-6, None)
        g, h = grad[rows].sum(), hess[rows].sum()
        for f, c in enumerate(cuts):
            code = codes[f][rows]
            gl, hl, n = (np.cumsum(np.bincount(code, w, len(c) + 1))[:-1] for w in (grad[rows], hess[rows], None))
            left, right = (np.clip(-a / (b + smooth), low, high) for a, b in ((gl, hl), (g - gl, h - hl)))
            gain = gl**2 / (hl + smooth) + (g - gl) ** 2 / (h - hl + smooth) - g**2 / (h + smooth)
            fits = (n >= least_rows) & (len(rows) - n >= least_rows) & (directions[f] * (right - left) >= 0)
            gain = np.where(fits, gain, 0)
            if len(gain) and gain.max() > found[0]:
                k = int(gain.argmax())
                found = (gain[k], (f, k, left[k], right[k]))
        return found[1]

    def grow(at, rows, grad, hess, low, high, level):
        split = best_split(rows, grad, hess, low, high) if level < depth else None
        if split is None:
            value = rate * np.clip(-grad[rows].sum() / (hess[rows].sum() + smooth), low, high)
            nodes[at] = [-1, 0.0, 0, value]
            margin[rows] += value
            return
        f, k, left_value, right_value = split
        left = len(nodes)
        nodes[at] = [f, cuts[f][k], left, 0.0]
        nodes.extend([[], []])
        middle = (left_value + right_value) / 2
        bounds = {0: ((low, high),) * 2, 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        above = codes[f][rows] > k
        for side, (lo, hi) in enumerate(bounds[int(directions[f])]):
            grow(left + side, rows[above == side], grad, hess, lo, hi, level + 1)

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(len(nodes))
        nodes.append([])
        grow(roots[-1], np.arange(len(x)), p - y, p * (1 - p), -np.inf, np.inf, 0)
    table = np.array(nodes or np.empty((0, 4)), dtype=np.float64)
    whole = table[:, [0, 2]].astype(np.int64)
    return Trees(whole[:, 0], table[:, 1], whole[:, 1], table[:, 3], np.array(roots, dtype=np.int64), base)
