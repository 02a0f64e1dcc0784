"""Gradient-boosted trees on the log-loss, the trees of many fits grown together.

Features are cut into bins once. For each level of the trees, all blocks of rows add
up counts, gradients and curvatures per open node, feature and bin, for all fits at once,
and the best splits follow from these sums. A grid search thus takes as many passes as
its deepest single fit. Gradients are rounded to multiples of a power of two, so their
sums are exact and the trees do not depend on how rows are spread over tasks. Of the two
nodes that a split makes, only the one with fewer rows is added up; the other is what is left of the split node.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.operators.logistic import FittedClassifier
from riskloom.operators.row_blocks import Block, HeldRows, SpreadRows

GRAIN = 2.0**20
#: A row counts as this much on top of its curvature, so that both are added up at once; exact for blocks of up to 2**17 rows.
ONE_ROW = 2.0**36
#: The least curvature of a leaf, which bounds the step it takes.
LEAST_CURVE = 1e-3


class BoostingFit(NamedTuple):
    """A fit to make: its step size, greatest tree depth, and the fold it leaves out (None: uses all rows)."""

    learning_rate: float
    max_depth: int
    left_out: int | None = None


class Boosted(NamedTuple):
    """A fit's first log-odds and its trees, each a ``Trees`` of one fit."""

    first: float
    trees: list


class Trees(NamedTuple):
    """One tree per fit, as arrays of fits x nodes. A leaf has feature -1; the right child stands behind the left one."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    rows: np.ndarray


@dataclass
class _State:
    """What a block of rows knows between passes.

    A task that holds its rows for the whole fit also keeps the node that each row has reached in the
    growing tree, and what the row adds to its node's sums. Elsewhere both are worked out in every pass.
    """

    bins: np.ndarray
    y: np.ndarray
    used: np.ndarray
    log_odds: np.ndarray
    node: np.ndarray | None = None
    weights: tuple[np.ndarray, np.ndarray] | None = None

    def after(self, trees: list[Trees]) -> _State:
        """The state once ``trees`` are part of the model."""
        return _State(self.bins, self.y, self.used, sum((_added(t, self.bins, self.node) for t in trees), self.log_odds))


def _leaves(trees: Trees, rows: np.ndarray, reached: np.ndarray | None = None) -> np.ndarray:
    """The node that each row ends in, for each fit, from the node ``reached`` on; ``rows`` are compared with the trees' cuts."""
    # Nodes and values are numbered through, as reading by one index is much faster than by two.
    n_fits, size = trees.feature.shape
    first, of_row, values = np.arange(n_fits) * size, np.arange(len(rows))[:, None] * rows.shape[1], np.ravel(rows)
    features, cuts, children = trees.feature.ravel(), trees.cut.ravel(), (trees.left + first[:, None]).ravel()
    node = np.tile(first, (len(rows), 1)) if reached is None else reached + first
    while True:
        feature = features.take(node)
        inner = feature >= 0
        if not inner.any():
            return node - first
        right = ~(values.take(of_row + np.maximum(feature, 0)) <= cuts.take(node))  # missing values go right
        node = np.where(inner, children.take(node) + right, node)


def _added(trees: Trees, rows: np.ndarray, reached: np.ndarray | None = None) -> np.ndarray:
    return trees.value[np.arange(len(trees.value)), _leaves(trees, rows, reached)]


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node's sums (features x bins x 3): the best feature and bin, whether it gains, and the sums left of it and in all."""
    left = sums.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    fit = lambda s: s[..., 1] ** 2 / np.maximum(s[..., 0], 1)  # how much of the squares a mean explains
    gain = np.where((left[..., 0] > 0) & (right[..., 0] > 0), fit(left) + fit(right) - fit(total), -1.0)
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    feature, cut = np.divmod(best, gain.shape[2])
    at = np.arange(len(gain))
    return feature, cut, gain[at, feature, cut] > 1e-9, left[at, feature, cut], total[:, 0, 0]


def boost(blocks: SpreadRows | HeldRows, edges: list[list[float]], fits: list[BoostingFit], n_trees: int) -> list[Boosted]:
    """Fit ``n_trees`` trees for each fit.

    ``edges`` are each feature's ascending cut values; a bin includes its upper one. Cuts in the
    returned trees are values of the features.
    """
    left_out = np.array([-1 if f.left_out is None else f.left_out for f in fits])
    rates, depths = np.array([f.learning_rate for f in fits]), np.array([f.max_depth for f in fits])
    n_bins = max(map(len, edges)) + 1
    bounds = np.array([[*e, *[np.inf] * (n_bins - len(e))] for e in edges])

    def sizes(block: Block) -> np.ndarray:
        used = block.fold[:, None] != left_out
        return np.stack([used.sum(axis=0), (used * block.y[:, None]).sum(axis=0)])

    rows, ones = blocks.summed(sizes)
    first = np.log((ones + 1e-9) / (rows - ones + 1e-9))

    def start(block: Block) -> _State:
        used = block.fold[:, None] != left_out
        some = used.any(axis=1)
        bins = np.stack([np.searchsorted(e, x) for e, x in zip(edges, block.x[some].T)], axis=1).astype(np.uint8)
        return _State(bins, block.y[some], used[some], np.tile(first, (len(bins), 1)))

    def sums_of(state: SpreadRows | HeldRows, recent: list[Trees], growing: Trees, slot: np.ndarray, n_counted: int) -> np.ndarray:
        def of_block(s: _State) -> np.ndarray:
            if s.weights is None:
                p = 1 / (1 + np.exp(-np.clip(s.after(recent).log_odds, -700, 700)))
                s.weights = np.round((s.y[:, None] - p) * GRAIN).ravel(), (ONE_ROW + np.round(p * (1 - p) * GRAIN)).ravel()
            s.node = _leaves(growing, s.bins, s.node)
            place = slot[np.arange(len(fits)), s.node]
            at = np.flatnonzero(s.used & (place >= 0))
            row, (slopes, curves) = at // len(fits), (w[at] for w in s.weights)
            first = place.ravel()[at] * n_bins
            cells = (first + b for b in s.bins[row].T)
            sums = np.array([[np.bincount(c, w, n_counted * n_bins) for w in (curves, slopes)] for c in cells])
            counts, curves = np.divmod(sums[:, 0], ONE_ROW)
            return np.stack([counts, sums[:, 1] / GRAIN, curves / GRAIN], axis=-1)

        return state.summed(of_block).reshape(len(edges), n_counted, n_bins, 3).swapaxes(0, 1)

    state, recent, out = blocks.mapped(start), [], []
    for _ in range(n_trees):
        if len(recent) == state.stored_every:
            newer = state.mapped(lambda s, trees=recent: s.after(trees))
            state.release()
            state, recent = newer, []
        feature, cut, left = (np.full((len(fits), 1), v) for v in (-1, 0, 0))
        value, reached = np.zeros((len(fits), 1)), rows[:, None].astype(float)
        slot, n_open, depth = np.arange(len(fits))[:, None], len(fits), 0
        sums, parent, twin = np.empty(0), np.zeros(len(fits), np.int64), np.full(len(fits), -1)
        while n_open:
            # ``twin`` is the smaller node of the same split, for nodes that follow from it and their parent.
            counted, who, node = twin < 0, *np.nonzero(slot >= 0)
            place = np.full(slot.shape, -1)
            place[who[counted], node[counted]] = np.arange(counted.sum())
            above, sums = sums, np.empty((n_open, len(edges), n_bins, 3))
            sums[counted] = sums_of(state, recent, Trees(feature, cut, left, value, reached), place, int(counted.sum()))
            if not counted.all():
                sums[~counted] = above[parent[~counted]] - sums[twin[~counted]]
            best, at_bin, gains, below, total = _best_splits(sums)
            size = feature.shape[1]
            split = np.flatnonzero(gains)
            # Each fit's new nodes follow its old ones, two for each split.
            order = np.zeros(len(fits), np.int64)
            grown = size + 2 * max(np.bincount(who[split], minlength=len(fits)), default=0)
            pad = lambda a, v: np.concatenate([a, np.full((len(fits), grown - size), v, a.dtype)], axis=1)
            feature, cut, left, value, reached, slot = pad(feature, -1), pad(cut, 0), pad(left, 0), pad(value, 0.0), pad(reached, 0.0), np.full((len(fits), grown), -1)
            if depth == 0:
                value[who, node] = rates[who] * total[:, 1] / np.maximum(total[:, 2], LEAST_CURVE)
            n_open, of_split = 0, np.zeros((len(fits), grown), np.int64)
            for k in split.tolist():
                f, cell = who[k], k
                child = size + 2 * order[f]
                order[f] += 1
                feature[f, node[k]], cut[f, node[k]], left[f, node[k]] = best[cell], at_bin[cell], child
                for side, s in enumerate((below[cell], total[cell] - below[cell])):
                    value[f, child + side] = rates[f] * s[1] / max(s[2], LEAST_CURVE)
                    reached[f, child + side], of_split[f, child + side] = s[0], cell
                    if depth + 1 < depths[f] and s[0] > 1:
                        slot[f, child + side], n_open = n_open, n_open + 1
            # Open nodes are numbered in the order of (fit, node), as they are found above.
            who, node = np.nonzero(slot >= 0)
            slot[who, node] = np.arange(len(who))
            other = size + ((node - size) ^ 1)
            larger = np.where(reached[who, node] == reached[who, other], node > other, reached[who, node] > reached[who, other])
            parent, twin = of_split[who, node], np.where(larger, slot[who, other], -1)
            depth += 1
        recent.append(Trees(feature, cut, left, value, reached))
        out.append(Trees(feature, np.where(feature >= 0, bounds[feature, cut], 0.0), left, value, reached))
    state.release()
    return [Boosted(float(first[i]), [Trees(*(a[i : i + 1] for a in t)) for t in out]) for i in range(len(fits))]


def staged_log_odds(fit: Boosted, x: np.ndarray, stages: list[int]) -> np.ndarray:
    """The rows' log-odds after each number of trees in ``stages``: rows x stages."""
    total, out = np.full(len(x), fit.first), {}
    for k, t in enumerate(fit.trees[: max(stages)]):
        total = total + _added(t, x)[:, 0]
        out[k + 1] = total
    return np.stack([out[s] for s in stages], axis=1)


class BoostedTrees(FittedClassifier):
    """The trees of one boosting fit."""

    @classmethod
    def of_fit(cls, fit: Boosted, n_trees: int) -> BoostedTrees:
        return cls.of(first=fit.first, trees=[[a[0].tolist() for a in t] for t in fit.trees[:n_trees]])

    def trees(self) -> list[Trees]:
        return [Trees(*(np.array([a]) for a in t)) for t in self.learned["trees"]]

    def log_odds(self, features: Column) -> Column:
        first, trees = self.learned["first"], self.trees()

        @F.arrow_udf("double")
        def scored(x: pa.Array) -> pa.Array:
            rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
            return pa.array(sum((_added(t, rows)[:, 0] for t in trees), np.full(len(rows), first)))

        return scored(features)
