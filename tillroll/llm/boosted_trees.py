"""Gradient-boosted trees with monotonic features, kept as flat arrays for fast scoring."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32
DAMPING = 1.0  # what a leaf's weight is drawn towards 0 by, in rows of evidence


@dataclass
class Trees:
    """All trees' nodes one after another; node ``below`` is followed by its sibling.

    A leaf stands below itself, so that every row takes ``depth`` steps in every tree.
    """

    depth: int
    start: float = 0.0  # log odds before any tree
    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    below: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add_node(self, value: float = 0.0) -> int:
        node = len(self.value)
        for column, entry in ((self.feature, 0), (self.threshold, np.inf), (self.below, node), (self.value, value)):
            column.append(entry)
        return node

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x``; a NaN counts as the smallest value."""
        feature, threshold, below, value = map(np.asarray, (self.feature, self.threshold, self.below, self.value))
        node = np.tile(np.array(self.roots, np.int64), (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth if self.roots else 0):
            node = below[node] + (x[row, feature[node]] > threshold[node])
        return self.start + (value[node].sum(axis=1) if self.roots else np.zeros(len(x)))

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -500, 500)))


def _weight(slope, curve, low, high):
    return np.clip(-slope / (curve + DAMPING), low, high)


def _loss(slope, curve, weight):
    return slope * weight + (curve + DAMPING) * weight**2 / 2


def fit_trees(x: np.ndarray, y: np.ndarray, direction: list[int], trees: int = 40, depth: int = 4, rate: float = 0.2, least_rows: int = 20) -> Trees:
    """Trees for the chance that ``y`` (0 or 1) is 1, given the features ``x``.

    ``direction`` has an entry per feature: with 1 the chance never falls as the feature rises,
    with -1 it never rises, with 0 either may happen. Without rows the chance is a half.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(depth, float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
    bins = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    cells = bins + np.arange(len(edges)) * BINS
    direction = np.array(direction)[:, None]
    # Splits stand after a bin; those after a feature's last edge would leave nothing to the right.
    possible = np.arange(BINS) < np.array([len(e) for e in edges])[:, None]

    def grow(node: int, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, low: float, high: float, levels: int) -> None:
        weight = _weight(slope[rows].sum(), curve[rows].sum(), low, high)
        model.value[node] = rate * float(weight)
        if not levels or len(rows) < 2 * least_rows:
            return
        left = [np.bincount(cells[rows].ravel(), np.repeat(of[rows], len(edges)), cells.shape[1] * BINS).reshape(-1, BINS).cumsum(axis=1)
                for of in (slope, curve, np.ones(len(y)))]
        right = [total[:, -1:] - total for total in left]
        w_left, w_right = (_weight(s, c, low, high) for s, c, _ in (left, right))
        gain = _loss(slope[rows].sum(), curve[rows].sum(), weight) - _loss(*left[:2], w_left) - _loss(*right[:2], w_right)
        allowed = possible & (left[2] >= least_rows) & (right[2] >= least_rows) & (direction * (w_right - w_left) >= 0)
        gain = np.where(allowed, gain, 0)
        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, cut] <= 1e-6:
            return
        # Everything below a split on a monotonic feature stays on its side of the middle.
        middle = float(w_left[feature, cut] + w_right[feature, cut]) / 2
        sides = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(direction[feature, 0])]
        goes_right = bins[rows, feature] > cut
        model.feature[node], model.threshold[node] = int(feature), float(edges[feature][cut])
        model.below[node] = model.add_node()
        model.add_node()
        for side, (some, bounds) in enumerate(zip((rows[~goes_right], rows[goes_right]), sides)):
            grow(model.below[node] + side, some, slope, curve, *bounds, levels - 1)

    for _ in range(trees):
        chance = model.chance(x)
        model.roots.append(model.add_node())
        grow(model.roots[-1], np.arange(len(y)), chance - y, chance * (1 - chance), -np.inf, np.inf, depth)
    return model
