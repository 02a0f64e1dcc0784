"""Training, tuning, k-means and model storage, checked by their properties."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import segments as sg
from riskloom.operators import training as tr
from riskloom.operators.boosting import BoostingFit, boost, staged_log_odds
from riskloom.operators.forests import grid_probabilities, held_out_probabilities, saved_forest
from riskloom.operators.metrics import roc_auc
from riskloom.operators.row_blocks import Block, HeldRows, SpreadRows, row_blocks

FEATS = ["x1", "x2"]


def _frame(spark, n=240, seed=7, rule="linear"):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rng.gauss(0, 1), rng.gauss(0, 1)
        if rule == "linear":
            y = 1 if (1.5 * x1 - x2 + rng.gauss(0, 0.8)) > 0 else 0
        else:
            y = 1 if x1 * x2 > 0 else 0
        rows.append((f"k{i}", x1 * 3 + 1, x2 - 2, y))
    df = spark.createDataFrame(rows, "CustomerId string, x1 double, x2 double, y int")
    part = F.when(F.pmod(F.xxhash64("CustomerId"), F.lit(5)) == 0, "test").otherwise("train")
    fold = F.when(part == "train", (F.pmod(F.xxhash64(F.concat("CustomerId", F.lit("f"))), F.lit(5)) + 1).cast("int"))
    return rows, df.withColumn("part", part).withColumn("fold", fold)


def _newton(x, y, c, iters=100):
    """Minimise sum log-loss + ||w||^2 / (2C), intercept unpenalised, by Newton's method."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1]) / c
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + pen @ w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_regression_matches_newton_solution(spark):
    _, df = _frame(spark)
    data = tr.TrainingData(df, FEATS, "CustomerId", "y")
    try:
        model = tr.fit_classifier(data, "logistic_regression", {"c": 1.0})
        train = data.train.select("features", "label").collect()
        x = np.array([r["features"].toArray() for r in train])
        y = np.array([r["label"] for r in train])
        w = _newton(x, y, 1.0)
        got = np.append(model.learned["coefficients"], model.learned["intercept"])
        assert np.allclose(got, w, rtol=1e-4, atol=1e-6)
    finally:
        data.release()


@pytest.mark.parametrize("name,params", [
    ("random_forest", {"n_estimators": 20, "max_depth": None}),
    ("gradient_boosting", {"n_estimators": 20, "learning_rate": 0.1, "max_depth": 3}),
])
def test_trees_learn_a_nonlinear_rule(spark, name, params):
    _, df = _frame(spark, n=400, rule="xor")
    data = tr.TrainingData(df, FEATS, "CustomerId", "y")
    try:
        model = data.pipeline(tr.fit_classifier(data, name, params, seed=42))
        test = df.where(F.col("part") == "test")
        scored = tr.predict(model, test, ["CustomerId", "y"])
        probs = [r["probability"] for r in scored.collect()]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert roc_auc(scored, "y", "probability").first()["roc_auc"] > 0.85
        again = data.pipeline(tr.fit_classifier(data, name, params, seed=42))
        assert sorted(probs) == sorted(r["probability"] for r in tr.predict(again, test, ["CustomerId"]).collect())
    finally:
        data.release()


def test_search_winner_and_seeded_draws(spark):
    _, df = _frame(spark)
    data = tr.TrainingData(df, FEATS, "CustomerId", "y")
    try:
        points = tr.grid_points({"c": [0.01, 1.0]})
        scores = tr.cross_validate(data, "logistic_regression", points, folds=5)
        table = tr.search_table(spark, "logistic_regression", points, scores).collect()
        winners = [r for r in table if r["is_winner"]]
        assert len(winners) == 1 and winners[0]["mean_auc"] == max(s for s in scores)
    finally:
        data.release()
    grid = tr.PARAM_GRIDS["gradient_boosting"]
    a, b = tr.random_points(grid, 10, 42), tr.random_points(grid, 10, 42)
    assert a == b and len(a) == 8 and len({tuple(sorted(p.items())) for p in a}) == 8
    small = tr.random_points({"c": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]}, 10, 42)
    assert len(small) == 10 and len({p["c"] for p in small}) == 10


def test_boosting_is_the_same_for_all_ways_to_run_it(spark):
    _, df = _frame(spark, n=300, rule="xor")
    data = tr.TrainingData(df, FEATS, "CustomerId", "y")
    try:
        fits = [BoostingFit(0.1, 3, 2), BoostingFit(0.3, 5)]
        together = boost(SpreadRows(row_blocks(data.train.repartition(3))), data.edges, fits, 12)
        alone = [boost(HeldRows(data.blocks.collect()), data.edges, [f], 7)[0] for f in fits]
        x = np.array([r["features"].toArray() for r in data.test.select("features").collect()])
        for a, b in zip(together, alone):
            assert a.first == b.first and np.array_equal(staged_log_odds(a, x, [7]), staged_log_odds(b, x, [7]))
    finally:
        data.release()


def test_first_split_and_leaves_of_boosting_equal_brute_force():
    rng = np.random.default_rng(4)
    x, y = np.round(rng.normal(size=(200, 3)), 1), rng.integers(0, 2, 200).astype(float)
    y[x[:, 1] > 0.4] = 1
    edges = [sorted(set(c)) for c in x.T]
    fit = boost(HeldRows([Block(x, y, np.ones(200, int))]), edges, [BoostingFit(1.0, 1)], 1)[0]
    g = y - y.mean()
    best = max(((f, e) for f in range(3) for e in edges[f][:-1]),
               key=lambda s: sum(g[m].sum() ** 2 / m.sum() for m in (x[:, s[0]] <= s[1], x[:, s[0]] > s[1])))
    tree = fit.trees[0]
    assert (tree.feature[0, 0], tree.cut[0, 0]) == best
    curve = y.mean() * (1 - y.mean())
    below = x[:, best[0]] <= best[1]
    assert np.allclose(tree.value[0, 1:3], [g[m].sum() / (curve * m.sum()) for m in (below, ~below)], rtol=1e-4)
    assert tree.rows[0].tolist() == [200, below.sum(), 200 - below.sum()]


def test_forest_grid_holds_the_whole_forest(spark, tmp_path):
    _, df = _frame(spark, n=200, rule="xor")
    data = tr.TrainingData(df, FEATS, "CustomerId", "y")
    try:
        model = tr.random_forest({"n_estimators": 8, "max_depth": None}).fit(data.train)
        model.save(str(tmp_path / "forest"))
        rows = model.transform(data.test).select("features", "probability").collect()
        x = np.array([r["features"].toArray() for r in rows])
        forest = saved_forest(spark, str(tmp_path / "forest"))
        p = grid_probabilities(forest, x, [(8, None), (3, 2), (1, 0)])
        assert np.allclose(p[:, 0], [r["probability"][1] for r in rows])
        assert len(np.unique(p[:, 1])) <= 4**3 and len(np.unique(p[:, 2])) == 1
    finally:
        data.release()


def test_forests_do_not_depend_on_how_rows_are_spread(spark):
    _, df = _frame(spark, n=300, rule="xor")
    data = tr.TrainingData(df, FEATS, "CustomerId", "y")
    try:
        learner = tr.random_forest({"n_estimators": 9}, 42, data.edges)
        one, other = (learner.fit(rows).forest(spark) for rows in (data.train, data.train.repartition(5, "features")))
        assert all(np.array_equal(a, b) for a, b in zip(one.nodes, other.nodes))
        # The rows of a fold are scored by the forest that never saw them.
        points = [(9, None), (4, 3)]
        found = held_out_probabilities(data.train, data.edges, points, 5, 42).where("fold = 2").collect()
        left_out = learner.fit(data.train.where("fold <> 2")).forest(spark)
        x = np.array([r["features"].toArray() for r in data.train.where("fold = 2").collect()])
        for i, p in enumerate(grid_probabilities(left_out, x, points).T):
            assert np.allclose(sorted(r["score"] for r in found if r["point"] == i), sorted(p), atol=1e-5)
    finally:
        data.release()


def test_model_registry_round_trip(spark, tmp_path):
    _, df = _frame(spark)
    data = tr.TrainingData(df, FEATS, "CustomerId", "y")
    try:
        registry = tr.ModelRegistry(spark, str(tmp_path / "models"))
        with pytest.raises(FileNotFoundError):
            registry.load("logistic_regression")
        with pytest.raises(ValueError):
            registry.load("svm")
        model = data.pipeline(tr.fit_classifier(data, "logistic_regression", {"c": 1.0}))
        registry.save("Logistic_Regression", model)
        registry.save("logistic_regression", model)
        loaded = registry.load("logistic_regression")
        test = df.where(F.col("part") == "test")
        before = {r["CustomerId"]: r["probability"] for r in tr.predict(model, test, ["CustomerId"]).collect()}
        after = {r["CustomerId"]: r["probability"] for r in tr.predict(loaded, test, ["CustomerId"]).collect()}
        assert before == after
    finally:
        data.release()


def test_kmeans_recovers_separated_groups(spark):
    rng = random.Random(3)
    rows = []
    for g, (r, f, m) in enumerate([(300, 2, 10.0), (10, 40, 5000.0), (100, 10, 900.0)]):
        for i in range(60):
            rows.append((f"g{g}_{i}", int(r + rng.gauss(0, 3)), int(f + rng.gauss(0, 1)), m + rng.gauss(0, 5)))
    rfm = spark.createDataFrame(rows, "CustomerId string, Recency long, Frequency long, Monetary double")
    model = sg.fit_segments(rfm, k=3, seed=42, starts=4, max_iter=50, parallelism=4)
    out = model.transform(rfm).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["CustomerId"].split("_")[0], set()).add(r["Cluster"])
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 3
    assert by_group["g0"] == {0}  # least engaged: lowest frequency + monetary
    for r in out:
        z = [r["Recency_z"], r["Frequency_z"], r["Monetary_z"]]
        d = [sum((a - b) ** 2 for a, b in zip(z, c)) for c in model.centroids]
        assert r["Cluster"] == int(np.argmin(d))
    assert math.isfinite(model.cost)


def test_boosting_adds_up_only_the_smaller_part_of_a_split(monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] > 0.8).astype(float)
    added, bincount = [], np.bincount

    def counted(cells, weights=None, minlength=0):
        if weights is not None:
            added.append(len(cells))
        return bincount(cells, weights, minlength)

    monkeypatch.setattr(np, "bincount", counted)
    edges = [sorted(np.quantile(c, np.arange(1, 20) / 20)) for c in x.T]
    tree = boost(HeldRows([Block(x, y, np.ones(400, int))]), edges, [BoostingFit(0.1, 2)], 1)[0].trees[0]
    assert sum(added) == 2 * 2 * (400 + min(tree.rows[0, 1:3]))  # two sums for each of two features


def test_a_search_makes_its_scores_once(spark, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    def scores(data, points, folds, seed):
        def score(batches):
            for batch in batches:
                made.add(batch.num_rows)
                yield batch

        rows = [(0, k, float(i % 2), (i % 7) / 7) for k in (1, 2) for i in range(20)]
        return spark.createDataFrame(rows, "point long, fold long, label double, score double").mapInArrow(score, "point long, fold long, label double, score double")

    monkeypatch.setitem(tr._SEARCHES, "logistic_regression", scores)
    assert tr.cross_validate(None, "logistic_regression", [{"c": 1.0}], 2)[0] is not None
    assert made.value == 40


def test_boosting_works_out_gradients_once_per_tree(monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    made, exp = [], np.exp

    def counted(values):
        made.append(len(values))
        return exp(values)

    monkeypatch.setattr(np, "exp", counted)
    edges = [sorted(np.quantile(c, np.arange(1, 20) / 20)) for c in x.T]
    fold = np.arange(400) % 4 + 1
    boost(HeldRows([Block(x, y, fold)]), edges, [BoostingFit(0.1, 3, left_out=1)], 2)
    assert made == [300, 300]  # only the rows that the fit uses


def test_small_data_are_scored_in_all_tasks(spark):
    data = tr.TrainingData(_frame(spark)[1], ["x1", "x2"], "CustomerId", "y")
    scores = tr._held_out_scores(data, {k: lambda x: x[:, :1] for k in range(1, 6)})
    assert data.blocks.getNumPartitions() == 1
    assert scores.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert scores.count() == data.n_train
    data.release()


def test_cluster_runs_keep_their_vectors(spark, monkeypatch):
    fit, cached = sg.KMeans.fit, []
    monkeypatch.setattr(sg.KMeans, "fit", lambda self, points: cached.append(points.storageLevel.useMemory) or fit(self, points))
    rfm = spark.createDataFrame([(f"c{i}", i % 3 * 50 + i, i % 3 + 1, float(i)) for i in range(60)], "CustomerId string, Recency long, Frequency long, Monetary double")
    sg.fit_segments(rfm, starts=2)
    assert cached == [False, False]  # of a cached table, a run would decode the rows in every round
