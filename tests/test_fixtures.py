"""Small hand-built inputs with expected values worked out from the formulas."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import distributions as dist
from riskloom.operators import features as fe
from riskloom.operators import metrics as mt
from riskloom.operators import rfm as rf
from riskloom.operators import sampling as sp
from riskloom.operators.feature_stages import FeatureStages


def test_rfm_elapsed_days_and_average_ranks(spark):
    rows = [
        ("A", "2025-01-01T23:00:00Z", 100.0),
        ("A", "2025-01-03T23:00:00Z", -40.0),
        ("B", "2025-01-04T12:00:00Z", -10.0),
        ("C", "2025-01-05T01:00:00Z", 100.0),
    ]
    df = spark.createDataFrame(rows, "CustomerId string, TransactionStartTime string, Amount double")
    got = {r["CustomerId"]: r for r in rf.rfm_score(rf.rfm_metrics(df)).collect()}
    # The snapshot is 2025-01-06 01:00; 26 hours are one period, not two calendar days.
    assert (got["A"]["Recency"], got["A"]["Frequency"], got["A"]["Monetary"], got["A"]["RFM_Score"]) == (2, 2, 100.0, 6.5)
    assert (got["B"]["Recency"], got["B"]["Frequency"], got["B"]["Monetary"], got["B"]["RFM_Score"]) == (1, 1, 0.0, 5.0)
    assert (got["C"]["Recency"], got["C"]["Frequency"], got["C"]["Monetary"], got["C"]["RFM_Score"]) == (1, 1, 100.0, 6.5)


def _woe_rows():
    rows = []
    for cat, bad, good in [("a", 2, 1), ("b", 1, 3), ("c", 0, 1)]:
        rows += [(cat, 1)] * bad + [(cat, 0)] * good
    return rows


def test_two_woe_formulas_and_information_value(spark):
    df = spark.createDataFrame(_woe_rows(), "ProductCategory string, FraudResult long")
    woe = {r["value"]: r["woe"] for r in fe.woe_table(df, ["ProductCategory"]).collect()}
    assert woe["a"] == pytest.approx(0.741937, abs=1e-6)
    assert woe["b"] == pytest.approx(-0.356675, abs=1e-6)
    assert woe["c"] == 0.0  # seen once
    bins = {r["value"]: r for r in fe.iv_bins(df, "ProductCategory").collect()}
    assert bins["a"]["woe"] == pytest.approx(-1.203973, abs=1e-6)
    assert bins["b"]["woe"] == pytest.approx(0.587787, abs=1e-6)
    assert bins["c"]["woe"] == pytest.approx(21.416413, abs=1e-6)
    assert bins["c"]["iv_term"] == pytest.approx(4.283283, abs=1e-6)
    iv = fe.information_value(df, ["ProductCategory"]).first()
    assert iv["iv"] == pytest.approx(5.001880, abs=1e-6)


def test_woe_needs_both_classes(spark):
    df = spark.createDataFrame([("x", 0), ("y", 0)], "CurrencyCode string, FraudResult long")
    with pytest.raises(ValueError, match="both classes"):
        fe.woe_table(df, ["CurrencyCode"])


def test_outlier_fences_whiskers_and_removal(spark):
    vals = [float(v) for v in range(1, 9)] + [100.0, None]
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(vals)], "TransactionId string, Amount double")
    f = dist.iqr_fences(df, ["Amount"]).first()
    assert (f["q1"], f["q3"], f["lower_fence"], f["upper_fence"]) == (3.0, 7.0, -3.0, 13.0)
    b = dist.box_stats(df, ["Amount"]).first()
    assert (b["lower_whisker"], b["upper_whisker"], b["outlier_count"]) == (1.0, 8.0, 1)
    kept, report = dist.remove_outliers(df, ["Amount"])
    assert kept.count() == 9 and kept.where(F.col("Amount").isNull()).count() == 1
    assert report[0]["rows_removed"] == 1 and report[0]["pct_removed"] == pytest.approx(10.0)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([("t1", float("nan")), ("t2", 5.0), ("t3", None)], "TransactionId string, Amount double")
    flags = {r["TransactionId"]: r["amount_outlier"] for r in dist.flag_outliers(df, ["Amount"]).collect()}
    assert flags == {"t1": False, "t2": False, "t3": False}


def test_exact_split_quotas(spark):
    rows = [(f"c{i}", 0) for i in range(7)] + [(f"d{i}", 1) for i in range(3)]
    df = spark.createDataFrame(rows, "CustomerId string, is_high_risk int")
    split = sp.stratified_split(df, "CustomerId", "is_high_risk", 0.2, 42)
    counts = {(r["is_high_risk"], r["part"]): r["count"] for r in split.groupBy("is_high_risk", "part").count().collect()}
    assert counts == {(0, "train"): 6, (1, "train"): 2, (0, "test"): 1, (1, "test"): 1}


def test_split_refuses_too_few_rows(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1)], "CustomerId string, is_high_risk int")
    with pytest.raises(ValueError):
        sp.stratified_split(df, "CustomerId", "is_high_risk", 0.2, 42)
    half = sp.stratified_split(df, "CustomerId", "is_high_risk", 0.5, 42)
    assert sorted((r["is_high_risk"], r["part"]) for r in half.collect()) == [
        (0, "test"), (0, "train"), (1, "test"), (1, "train")]


def test_metrics_and_auc_fixture(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "score double, label int")
    df = df.withColumn("pred", (F.col("score") > 0.5).cast("int"))
    m = mt.classification_metrics(df, "label", "pred").first()
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.75, 1.0, 0.5)
    assert m["f1_score"] == pytest.approx(0.666667, abs=1e-6)
    assert mt.roc_auc(df, "label", "score").first()["roc_auc"] == pytest.approx(0.875)


def test_auc_undefined_for_one_class(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "score double, label int")
    r = mt.roc_auc(df, "label", "score").first()
    assert (r["positives"], r["negatives"], r["roc_auc"]) == (0, 2, None)


def test_pipeline_fixture(spark):
    rows = [
        ("C1", 100, "2025-12-16T10:00:00Z", 1, 256, 1, 1, 2, 0),
        ("C1", 200, "2025-12-16T12:00:00Z", 1, 256, 2, 1, 2, 1),
        ("C2", 300, "2025-12-16T15:00:00Z", 2, 256, 1, 2, 4, 0),
    ]
    df = spark.createDataFrame(rows, "CustomerId string, Amount long, TransactionStartTime string, CurrencyCode long, "
                                     "CountryCode long, ProductCategory long, ChannelId long, PricingStrategy long, "
                                     "FraudResult long")
    aggs = {r["CustomerId"]: r for r in fe.customer_aggregates(df).collect()}
    assert (aggs["C1"]["Total_Transaction_Amount"], aggs["C1"]["Average_Transaction_Amount"],
            aggs["C1"]["Transaction_Count"]) == (300.0, 150.0, 2)
    assert aggs["C1"]["Std_Dev_Transaction_Amount"] == pytest.approx(70.710678, abs=1e-6)
    assert (aggs["C2"]["Transaction_Count"], aggs["C2"]["Std_Dev_Transaction_Amount"]) == (1, 0.0)
    parts = fe.DateParts().transform(df).select("Transaction_Hour", "Transaction_Day", "Transaction_Month",
                                                "Transaction_Year").collect()
    assert sorted(r[0] for r in parts) == [10, 12, 15] and {tuple(r[1:]) for r in parts} == {(16, 12, 2025)}
    stages = FeatureStages.fit(df)
    out = stages.transform(df).orderBy("Amount").collect()
    assert [round(r["Amount"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert {r["Transaction_Year"] for r in out} == {0.0}
    assert all(v is not None and not math.isnan(v) for r in out for v in r[1:])


def test_imputation_fixture(spark):
    df = spark.createDataFrame([("C1", 100.0, 1), ("C1", None, 2), ("C2", 300.0, 1)],
                               "CustomerId string, Amount double, CurrencyCode long")
    c1 = [r for r in fe.customer_aggregates(df).collect() if r["CustomerId"] == "C1"][0]
    assert (c1["Total_Transaction_Amount"], c1["Transaction_Count"], c1["Std_Dev_Transaction_Amount"]) == (100.0, 1, 0.0)
    filled = fe.ModeImputer(["Amount"]).fit(df).transform(df)
    assert sorted(r["Amount"] for r in filled.collect()) == [100.0, 100.0, 300.0]


def test_first_row_per_key_is_skew_safe(spark):
    rows = [("hot", f"2025-01-{d:02d}T00:00:00Z", f"t{d}") for d in range(1, 29)] * 50 + [("cold", None, "z1"), ("cold", None, "a1")]
    df = spark.createDataFrame(rows, "CustomerId string, TransactionStartTime string, TransactionId string")
    first = {r["CustomerId"]: r["TransactionId"] for r in
             sp.first_row_per_key(df, "CustomerId", [*sp.nulls_last("TransactionStartTime"), F.col("TransactionId")]).collect()}
    assert first == {"hot": "t1", "cold": "a1"}
