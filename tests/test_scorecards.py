"""Scorecard bins, Box-Cox powers, Shapley values, group comparison and single models, against brute force."""

import collections
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.power_transform import BoxCox
from riskloom.operators.scorecard import Scorecard, monotone_bins
from riskloom.plans import training_jobs


def test_bins_have_the_highest_information_value():
    rng = np.random.default_rng(2)
    for _ in range(40):
        m = int(rng.integers(1, 8))
        rows = rng.integers(1, 30, m)
        bad = np.minimum(rng.integers(0, 12, m), rows)
        if not 0 < bad.sum() < rows.sum():
            continue
        best = -math.inf
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, m), k) for k in range(m)):
            n, b = (np.add.reduceat(v, [0, *cuts]) for v in (rows, bad))
            change = np.sign(b[1:] * n[:-1] - b[:-1] * n[1:])
            if ((b > 0) & (b < n)).all() and (abs(change.sum()) == len(change)):
                g, r = (n - b) / (rows - bad).sum(), b / bad.sum()
                best = max(best, ((g - r) * np.log((g + 1e-10) / (r + 1e-10))).sum())
        found = monotone_bins([*map(float, range(m - 1)), None], rows.tolist(), bad.tolist())
        assert sum(b.iv_term for b in found) == pytest.approx(best) and sum(b.rows for b in found) == rows.sum()
    with pytest.raises(ValueError, match="both labels"):
        monotone_bins([None], [3], [0])


def test_box_cox_power_is_the_likeliest(spark):
    rng = np.random.default_rng(3)
    columns = [np.round(np.exp(rng.normal(5, 2, 300))), np.round(rng.normal(40, 5, 300) ** 2), np.full(300, 7.0)]
    rows = [tuple(None if i == 5 else float(c[i]) for c in columns) for i in range(300)]
    powers = BoxCox(["a", "b", "c"]).fit(spark.createDataFrame(rows, "a double, b double, c double")).powers

    def likelihood(x, k):
        y = np.log1p(x)
        return -len(x) / 2 * np.log((y if k == 0 else np.expm1(k * y) / k).var()) + (k - 1) * y.sum()

    for name, x in zip("ab", columns):
        x = np.delete(x, 5)
        near = [powers[name] + d for d in (-1e-4, 0, 1e-4)]
        assert max(near, key=lambda k: likelihood(x, k)) == near[1]
        assert likelihood(x, near[1]) >= max(likelihood(x, k) for k in np.linspace(-5, 5, 2001)) - 1e-9
    assert powers["c"] == 1.0


def test_one_model_by_name(spark, sf001):
    row = training_jobs.train_named_model(spark, sf001).first()
    assert row.model == "random_forest" and row.best_params["n_estimators"] in (50, 150) and row.best_params["max_depth"] in (3, 8)
    assert all(0 <= row[c] <= 1 for c in ("mean_auc", "accuracy", "precision", "recall", "f1_score", "roc_auc"))
    plain = training_jobs.tune_and_evaluate(spark, sf001, "logistic_regression").first()
    assert plain.mean_auc is None and plain.best_params == {"c": 1.0}
    with pytest.raises(ValueError, match="unknown model"):
        training_jobs.tune_and_evaluate(spark, sf001, "svm")


def test_a_scorecard_counts_its_bins_once(spark):
    customers = spark.range(400).select(
        F.col("id").cast("string").alias("CustomerId"), (F.col("id") % 40).cast("double").alias("amount"), F.concat(F.lit("c"), F.col("id") % 3).alias("channel"),
        (F.col("id") % 40 + F.col("id") % 7 > 25).cast("int").alias("bad"))
    card = Scorecard.fit(customers, ["amount"], ["channel"], "CustomerId", "bad")
    assert "Aggregate" not in card.woe.table._jdf.queryExecution().optimizedPlan().toString()
    assert card.score(customers, ["CustomerId"]).count() == 400
