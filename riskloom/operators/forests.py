"""Random forests of fully grown trees, grown by many tasks at once.

Features are cut into bins, so that a row takes some 25 bytes. All rows go to each of a
fixed number of tasks, and a task grows its share of the trees of all forests. How often a
tree draws a row follows from the row's key, so the trees do not depend on the tasks, on their number or on
the order of rows. The driver never sees the rows.

The first trees of a forest are a smaller forest, and a fully grown tree that is read
down to some depth is the tree that stops there, since splits do not depend on later ones.
A search thus grows one forest per fold, and the task that grows a tree also applies it to the rows left out.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.logistic import FittedClassifier
from riskloom.operators.row_blocks import BLOCK_ROWS
from riskloom.session import shared_folder

FEATURE_BINS = 32  # ranges of each feature's values between which trees split
#: Tasks that grow trees, for each task that runs at a time.
TASKS_PER_SLOT = 2
#: Shares of a class are added up as multiples of this part, so that their sums are exact.
GRAIN = 2**20
#: The chance that a row is drawn so many times at most, for a sample as large as the rows.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


class Tree(NamedTuple):
    """The nodes of a tree, level by level. A leaf has feature -1; the right child stands behind the left one; ``share`` is the share of class 1."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray


class Forest(NamedTuple):
    """The nodes of all trees in one set of arrays, each tree's first node, and the cut values that ``cut`` counts."""

    roots: np.ndarray
    nodes: Tree
    edges: list[list[float]]


class _Rows(NamedTuple):
    """Binned rows, their 0/1 labels, folds and keys, and the number of rows in each block."""

    bins: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    blocks: list[tuple[int, int]]


def feature_cuts(rows: DataFrame) -> list[list[float]]:
    """Each feature's cut values, close to its quantiles."""
    values = rows.select(F.posexplode(vector_to_array("features")).alias("feature", "x"))
    shares = [i / FEATURE_BINS for i in range(1, FEATURE_BINS)]
    found = values.groupBy("feature").agg(F.percentile_approx("x", shares, 10_000).alias("cuts")).collect()
    cuts = {r["feature"]: sorted(set(r["cuts"])) for r in found}
    return [cuts[i] for i in range(len(cuts))]


def binned(x: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    """The bin of every value; a bin includes its upper cut value, and missing values are in the last one."""
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1).astype(np.uint8)


def _times_drawn(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row: a Poisson number that follows from the row's key."""
    z = key + np.uint64((0x9E3779B97F4A7C15 * (tree + 1) + 0xD1B54A32D192ED03 * seed) % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return np.searchsorted(DRAWN_AT_MOST, (z >> np.uint64(11)) * 2.0**-53, side="right")


def grow_tree(bins: np.ndarray, y: np.ndarray, drawn: np.ndarray, max_depth: int | None, seed: Sequence[int]) -> Tree:
    """Split until every leaf holds one class or none of the features tried tells its rows apart.

    Each node tries the square root of the number of features and takes the split that lowers the Gini impurity most.
    """
    n_features, values = bins.shape[1], bins.ravel()
    tried = math.ceil(math.sqrt(n_features))
    # Each row drawn is where its bins start in ``values``, its node's place in the level, and how often it was drawn with its label.
    some = np.flatnonzero(drawn)
    start, node, row = some * n_features, np.zeros(len(some), np.int64), drawn[some].astype(np.int64) << 1 | y[some]
    # The number of rows and that of class 1 are added up as one number.
    both = (np.arange(64) >> 1) * (np.int64(1) << 32 | np.arange(64) & 1)
    pure = lambda s: (s & 0xFFFFFFFF).astype(float) ** 2 / (s >> 32)
    sums = both[row].sum(keepdims=True)
    levels, size = [], 1
    while True:
        depth, n = len(levels), len(sums)
        rows, ones = sums >> 32, sums & 0xFFFFFFFF
        level = Tree(np.full(n, -1, np.int8), np.zeros(n, np.uint8), np.zeros(n, np.int32), (ones / np.maximum(rows, 1)).astype(np.float32))
        levels.append(level)
        mixed = (ones > 0) & (ones < rows)
        if depth == max_depth or not mixed.any():
            break
        opened, inside = np.flatnonzero(mixed), np.flatnonzero(mixed[node])
        start, node, row = start[inside], (np.cumsum(mixed) - 1)[node[inside]], row[inside]
        total = sums[opened]
        columns = np.random.default_rng([*seed, depth]).random((len(opened), n_features)).argsort(axis=1)[:, :tried]
        # Rows sorted by node, feature tried and bin: running sums give what lies left of each cut.
        found = values.take(columns.take(node, axis=0) + start[:, None]).astype(np.int64) << 6
        found += (node * (tried << 12) + row)[:, None]
        found += np.arange(tried) << 12
        found = np.sort(found.ravel())
        place, below = found >> 6, both.take(found & 63).cumsum()
        ends = np.flatnonzero(place[1:] != place[:-1])
        ends = ends[place[ends + 1] >> 6 == place[ends] >> 6]
        group = place[ends] >> 6
        which, of_group = group // tried, np.repeat(total, tried)
        below = below[ends] - (of_group.cumsum() - of_group)[group]
        above = total[which] - below
        gain = pure(below) + pure(above) - pure(total)[which]
        best = np.zeros(len(opened))
        np.maximum.at(best, which, gain)
        at = np.flatnonzero((gain == best[which]) & (gain > 1e-9))
        split, first = np.unique(which[at], return_index=True)
        if not len(split):
            break
        at = at[first]
        feature, cut, child = columns[split, group[at] % tried], place[ends[at]] & 63, np.full(len(opened), -1)
        level.feature[opened[split]], level.cut[opened[split]] = feature, cut
        level.left[opened[split]] = size + 2 * np.arange(len(split))
        child[split] = np.arange(len(split))
        inside = np.flatnonzero(child[node] >= 0)
        parent, start, row = child[node[inside]], start[inside], row[inside]
        node = 2 * parent + (values[start + feature[parent]] > cut[parent])
        sums = np.stack([below[at], above[at]], axis=1).ravel()
        size += len(sums)
    return Tree(*(np.concatenate(a) for a in zip(*levels)))


def _shares(nodes: Tree, roots: np.ndarray, bins: np.ndarray, depths: set[int | None]) -> dict[int | None, np.ndarray]:
    """The share of class 1 in the node that each row reaches in each tree, by greatest depth: rows x trees."""
    node, at, depth, shares = np.tile(roots, (len(bins), 1)), np.arange(len(bins))[:, None], 0, {}
    while True:
        if depth in depths:
            shares[depth] = nodes.share[node]
        feature = nodes.feature[node]
        inner = feature >= 0
        if not inner.any() or len(shares) == len(depths):
            break
        node = np.where(inner, nodes.left[node] + (bins[at, feature] > nodes.cut[node]), node)
        depth += 1
    return {d: shares[d] if d in shares else nodes.share[node] for d in depths}


def grid_probabilities(forest: Forest, x: np.ndarray, points: Sequence[tuple[int, int | None]]) -> np.ndarray:
    """The rows' mean share of class 1 for each point (number of trees, greatest depth or None): rows x points."""
    shares = _shares(forest.nodes, forest.roots, binned(x, forest.edges), {d for _, d in points})
    return np.stack([shares[d][:, :n].mean(axis=1, dtype=float) for n, d in points], axis=1)


def _in_tasks(rows: DataFrame, edges: list[list[float]], n_trees: int, work: Callable[[_Rows, range], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``work`` yields for all rows and the numbers of a task's trees, for every task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                x, *rest = batch.slice(i, BLOCK_ROWS).columns
                bins = binned(x.flatten().to_numpy().reshape(len(x), -1), edges)
                arrays = [bins, *(c.to_numpy().astype(t) for c, t in zip(rest, (np.uint8, np.int16, np.int64)))]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=["bins", "y", "fold", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = pa.Table.from_batches(list(batches))
        if not blocks.num_rows:
            return
        of = lambda name, kind: np.frombuffer(b"".join(blocks[name].to_pylist()), kind)
        sizes = [len(y) for y in blocks["y"].to_pylist()]
        held = _Rows(of("bins", np.uint8).reshape(sum(sizes), -1), of("y", np.uint8), of("fold", np.int16), of("key", np.uint64), list(zip(blocks["block"].to_pylist(), sizes)))
        yield from work(held, range(blocks["task"][0].as_py(), n_trees, n_tasks))

    n_tasks = min(n_trees, TASKS_PER_SLOT * rows.sparkSession.sparkContext.defaultParallelism)
    keys = [c for c in rows.columns if c not in ("features", "label", "fold")] or rows.columns
    fold = F.coalesce("fold", F.lit(0)) if "fold" in rows.columns else F.lit(0)
    packed = rows.select(vector_to_array("features"), "label", fold, F.xxhash64(*keys)).mapInArrow(pack, "bins binary, y binary, fold binary, key binary")
    dealt = packed.withColumn("block", F.monotonically_increasing_id()).withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))))
    return dealt.repartitionById(n_tasks, F.col("task")).mapInArrow(run, schema)


def held_out_probabilities(rows: DataFrame, edges: list[list[float]], points: Sequence[tuple[int, int | None]], folds: int, seed: int) -> DataFrame:
    """(point, fold, label, score) of every row under the forests grown without its fold (1 to ``folds``), for each point
    (number of trees, greatest depth or None)."""
    depths = {d for _, d in points}
    deepest = None if None in depths else max(depths)

    def grow(held: _Rows, numbers: range) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(held.y), len(points)), np.int32)
        for number in numbers:
            tree, k = divmod(number, folds)
            out = held.fold == k + 1
            grown = grow_tree(held.bins, held.y, np.where(out, 0, _times_drawn(held.key, tree, seed)), deepest, [seed, tree])
            shares = {d: np.round(s[:, 0] * GRAIN).astype(np.int32) for d, s in _shares(grown, np.zeros(1, np.int64), held.bins[out], depths).items()}
            sums[out] += np.stack([shares[d] * (tree < n) for n, d in points], axis=1)
        start = 0
        for block, size in held.blocks:
            part = slice(start, start := start + size)
            yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([a[part].tobytes()], pa.binary()) for a in (held.y, held.fold, sums))], names=["block", "y", "fold", "sums"])

    def added(parts: pa.Table) -> pa.Table:
        y, fold = (np.frombuffer(parts[c][0].as_py(), t) for c, t in (("y", np.uint8), ("fold", np.int16)))
        score = sum(np.frombuffer(s.as_py(), np.int32).astype(np.int64) for s in parts["sums"]).reshape(len(y), -1) / [n * GRAIN for n, _ in points]
        columns = [np.tile(np.arange(len(points)), len(y)), np.repeat(fold, len(points)).astype(np.int64), np.repeat(y, len(points)).astype(float), score.ravel()]
        return pa.table(columns, names=["point", "fold", "label", "score"])

    sums = _in_tasks(rows, edges, folds * max(n for n, _ in points), grow, "block long, y binary, fold binary, sums binary")
    return sums.groupBy("block").applyInArrow(added, "point long, fold long, label double, score double")


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.sparkSession.read.parquet(self.instance.trees_path).write.parquet(f"{path}/data")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> RandomForest:
        model = super().load(path)
        model.trees_path = f"{path}/data"
        return model


class RandomForest(FittedClassifier):
    """A forest whose trees lie in a table, a row each."""

    trees_path: str
    _held: Broadcast | None = None

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)

    def forest(self, spark: SparkSession) -> Forest:
        trees = spark.read.parquet(self.trees_path).toArrow().sort_by("tree")
        nodes = [np.frombuffer(b"".join(trees[c].to_pylist()), t) for c, t in zip(Tree._fields, (np.int8, np.uint8, np.int32, np.float32))]
        sizes = [len(f) for f in trees["feature"].to_pylist()]
        roots = np.cumsum([0, *sizes[:-1]])
        nodes[2] = nodes[2] + np.repeat(roots, sizes).astype(np.int32)
        return Forest(roots, Tree(*nodes), self.learned["edges"])

    def positive_share(self, features: Column) -> Column:
        if self._held is None:
            spark = SparkSession.active()
            self._held = spark.sparkContext.broadcast(self.forest(spark))
        held = self._held

        @F.arrow_udf("double")
        def scored(x: pa.Array) -> pa.Array:
            rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
            return pa.array(grid_probabilities(held.value, rows, [(len(held.value.roots), None)])[:, 0])

        return scored(features)


class RandomForestLearner(NamedTuple):
    """Grows ``n_trees`` trees on rows with ``features`` (a vector) and a 0/1 ``label``; their other columns are the rows' key."""

    n_trees: int
    max_depth: int | None
    seed: int
    edges: list[list[float]] | None = None

    def fit(self, rows: DataFrame) -> RandomForest:
        edges = self.edges or feature_cuts(rows)
        seed, max_depth = self.seed, self.max_depth

        def grow(held: _Rows, numbers: range) -> Iterator[pa.RecordBatch]:
            for tree in numbers:
                grown = grow_tree(held.bins, held.y, _times_drawn(held.key, tree, seed), max_depth, [seed, tree])
                yield pa.RecordBatch.from_arrays([pa.array([tree]), *(pa.array([a.tobytes()], pa.binary()) for a in grown)], names=["tree", *Tree._fields])

        model = RandomForest.of(edges=edges)
        model.trees_path = f"{shared_folder(rows.sparkSession)}/riskloom-forests-{uuid.uuid4().hex}"
        trees = _in_tasks(rows, edges, self.n_trees, grow, "tree long, feature binary, cut binary, left binary, share binary")
        trees.write.parquet(model.trees_path)
        return model


def saved_forest(spark: SparkSession, path: str) -> Forest:
    """Read the trees of a saved random forest."""
    return RandomForest.load(path).forest(spark)
