"""Gradient-boosted trees for two classes, with monotonic constraints.

Training takes a bounded table in memory. The trees are kept flat: one numpy array
each for the features, limits, children and values of all nodes, so that a batch of
rows descends all trees with a few array operations a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NO_SPLIT = -1


@dataclass
class Trees:
    """Node arrays. ``roots`` has the first node of each tree; a leaf is its own child."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                below = rows[every, self.feature[node]] <= self.limit[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, least: int = 5) -> Trees:
    """Fit ``trees`` trees. ``monotone`` has -1, 0 or 1 a feature: how the score may change as it grows."""
    share = np.clip(labels.mean() if len(labels) else 1.0, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, limit, left, right, value
    roots = []
    if len(set(labels.tolist())) == 2:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)])
        total = np.full(len(rows), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, bend = labels - p, p * (1 - p)
            roots.append(len(nodes))
            grown = _grow(nodes, binned, cuts, slope, bend, np.arange(len(rows)), monotone, depth, rate, least, -np.inf, np.inf)
            for members, value in grown:
                total[members] += value
    table = np.array(nodes or [[0, 0, 0, 0, 0]], float)
    feature, left, right = (table[:, i].astype(int) for i in (0, 2, 3))
    return Trees(base, depth, np.array(roots, int), feature, table[:, 1], left, right, table[:, 4])


def _grow(nodes, binned, cuts, slope, bend, members, monotone, depth, rate, least, low, high) -> list[tuple[np.ndarray, float]]:
    """Append the subtree over ``members``; their leaves. Values stay within ``low`` and ``high``."""
    me = len(nodes)
    value = float(np.clip(_value(slope[members].sum(), bend[members].sum()), low, high)) * rate
    nodes.append([0, 0.0, me, me, value])
    feature, cut, middle = _best_split(binned, cuts, slope, bend, members, monotone, least, low, high) if depth else (_NO_SPLIT, 0, 0.0)
    if feature == _NO_SPLIT:
        return [(members, value)]
    below = binned[members, feature] <= cut
    sides = [(low, high), (low, high)]
    if monotone[feature]:
        sides = [(low, middle), (middle, high)] if monotone[feature] > 0 else [(middle, high), (low, middle)]
    leaves, children = [], []
    for side, (a, b) in zip((members[below], members[~below]), sides):
        children.append(len(nodes))
        leaves += _grow(nodes, binned, cuts, slope, bend, side, monotone, depth - 1, rate, least, a, b)
    nodes[me] = [feature, float(cuts[feature][cut]), *children, 0.0]
    return leaves


def _value(slope, bend):
    return slope / (bend + 1.0)


def _best_split(binned, cuts, slope, bend, members, monotone, least, low, high) -> tuple[int, int, float]:
    """Feature, bin and middle value of the split that gains most among those the constraints allow."""
    best, choice = 1e-6, (_NO_SPLIT, 0, 0.0)
    g, h = slope[members], bend[members]
    gain = lambda a, b, v: 2 * a * v - (b + 1.0) * v * v
    whole = gain(g.sum(), h.sum(), np.clip(_value(g.sum(), h.sum()), low, high))
    for f, limits in enumerate(cuts):
        if not len(limits):
            continue
        of = binned[members, f]
        sums = [np.bincount(of, w, len(limits) + 1).cumsum() for w in (g, h, np.ones(len(of)))]
        (gl, hl, nl), (gt, ht, nt) = ([s[:-1] for s in sums], [s[-1] for s in sums])
        vl, vr = np.clip(_value(gl, hl), low, high), np.clip(_value(gt - gl, ht - hl), low, high)
        won = gain(gl, hl, vl) + gain(gt - gl, ht - hl, vr) - whole
        allowed = (nl >= least) & (nt - nl >= least) & (monotone[f] * (vr - vl) >= 0)
        won = np.where(allowed, won, -np.inf)
        cut = int(won.argmax())
        if won[cut] > best:
            best, choice = won[cut], (f, cut, float(vl[cut] + vr[cut]) / 2)
    return choice
