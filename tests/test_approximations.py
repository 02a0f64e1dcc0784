"""The approximate jobs stay within their stated error of the exact ones."""

import numpy as np

from riskloom.plans import eda_jobs, profiling_jobs
from riskloom.plans.sqltext import NUMERIC
from riskloom.sources.tables import read_transactions


def test_approx_kde_within_one_percent_of_peak(spark, sf01):
    exact = {(r["column_name"], r["point"]): r for r in eda_jobs.kde_curve(spark, sf01).collect()}
    approx = {(r["column_name"], r["point"]): r for r in eda_jobs.approx_kde_curve(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for col in {c for c, _ in exact}:
        peak = max(r["density_count"] for (c, _), r in exact.items() if c == col)
        for (c, p), r in exact.items():
            if c == col:
                a = approx[(c, p)]
                assert a["x"] == r["x"] and a["density_count"] >= 0
                assert abs(a["density_count"] - r["density_count"]) <= 0.01 * peak


def test_approx_fences_within_rank_error(spark, sf01):
    txn = read_transactions(spark, sf01).toPandas()
    got = {r["column_name"]: r for r in eda_jobs.approx_iqr_fences(spark, sf01).collect()}
    for col in NUMERIC:
        vals = np.sort(txn[col].astype(float).dropna().to_numpy())
        n = len(vals)
        for p, key in [(0.25, "q1"), (0.75, "q3")]:
            q = got[col][key]
            lo = np.searchsorted(vals, q, side="left")
            hi = np.searchsorted(vals, q, side="right") - 1
            target = p * (n - 1)
            assert hi >= lo, f"{col} {key} is not a value of the column"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        r = got[col]
        assert r["iqr"] == r["q3"] - r["q1"] and r["lower_fence"] == r["q1"] - 1.5 * r["iqr"]


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {r["column_name"]: r["distinct_count"] for r in profiling_jobs.distinct_counts(spark, sf01).collect()}
    approx = {r["column_name"]: r["approx_distinct_count"] for r in profiling_jobs.approx_distinct_counts(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for col, e in exact.items():
        assert approx[col] == 0 if e == 0 else abs(approx[col] - e) <= 0.05 * e
