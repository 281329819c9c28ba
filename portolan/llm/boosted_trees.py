"""Gradient-boosted trees for a yes-or-no verdict, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees' nodes in one set of arrays. A node sends a row to ``left`` if its ``feature`` is at
    most ``threshold``, else to the node after that; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                left = self.left[node]
                right = (x[rows, self.feature[node]] > self.threshold[node]) & (left != node)
                node = left + right
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotonic: dict[int, int] | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    smooth: float = 5.0,
    least: int = 20,
) -> Trees:
    """Fit ``trees`` trees to labels ``y`` by the logistic loss.

    ``monotonic`` maps a feature to +1 or -1: the score never falls, or never rises, as that feature
    grows. A split that breaks this is refused, and the values below a split on such a feature stay
    on their side of the two halves' midpoint. Without rows the trees answer 0.5.
    """
    signs = np.zeros(x.shape[1], int)
    for f, s in (monotonic or {}).items():
        signs[f] = s
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
    codes = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    nodes: list[list] = []  # feature, threshold, left, value
    roots, total = [], np.full(len(y), base)

    def leaf_value(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + smooth), low, high))

    def grow(at: int, rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> None:
        g, h = grad[rows].sum(), hess[rows].sum()
        nodes[at] = [0, 0.0, at, rate * leaf_value(g, h, low, high)]
        best = (1e-6, None)
        if level < depth and len(rows) >= 2 * least:
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                c, k = codes[rows, f], len(e) + 1
                gl, hl, nl = (np.cumsum(np.bincount(c, w, k))[:-1] for w in (grad[rows], hess[rows], None))
                vl, vr = np.clip(-gl / (hl + smooth), low, high), np.clip(-(g - gl) / (h - hl + smooth), low, high)
                gain = gl**2 / (hl + smooth) + (g - gl) ** 2 / (h - hl + smooth) - g**2 / (h + smooth)
                gain[(nl < least) | (len(rows) - nl < least) | (signs[f] * (vr - vl) < 0)] = 0
                if gain[i := int(gain.argmax())] > best[0]:
                    best = (gain[i], (f, i, float(vl[i] + vr[i]) / 2))
        if best[1] is None:
            total[rows] += nodes[at][3]
            return
        f, i, middle = best[1]
        left = len(nodes)
        nodes.extend([[], []])
        nodes[at][:3] = [f, float(edges[f][i]), left]
        goes = codes[rows, f] <= i
        lows, highs = [low, low], [high, high]
        if signs[f]:
            (highs if signs[f] > 0 else lows)[0] = middle
            (lows if signs[f] > 0 else highs)[1] = middle
        grow(left, rows[goes], grad, hess, level + 1, lows[0], highs[0])
        grow(left + 1, rows[~goes], grad, hess, level + 1, lows[1], highs[1])

    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        roots.append(len(nodes))
        nodes.append([])
        grow(roots[-1], np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf)
    columns = list(zip(*nodes)) if nodes else [[], [], [], []]
    return Trees(
        np.array(roots, int), np.array(columns[0], int), np.array(columns[1], float),
        np.array(columns[2], int), np.array(columns[3], float), depth, base,
    )
