"""Hard inputs: malformed requests, long fields, one-class targets, late requests, other partitionings."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import parse_utc_text
from riskloom.operators import features, training
from riskloom.schema import FEATURE_COLUMNS
from riskloom.session import configure
from riskloom.sources.tables import read_table


def request_body(**changes):
    # made up for the test
    return json.dumps({"CustomerId": "CustomerId_7", **dict.fromkeys(FEATURE_COLUMNS, 0.5), **changes})


def test_shares_of_the_class_that_occurs(spark):
    rows = features.iv_bins(spark.createDataFrame([("a", 0), ("a", 0), ("b", 0)], "c string, FraudResult int"), "c").orderBy("value").collect()
    assert [(r.dist_good, r.dist_bad, r.woe, r.iv_term) for r in rows] == [(2 / 3, None, None, None), (1 / 3, None, None, None)]


def test_woe_of_known_unknown_and_missing_values(spark):
    table = spark.createDataFrame([("c", "a", 0.5), ("c", None, -1.0)], "column_name string, value string, woe double")
    rows = features.WoeEncoderModel(table, ["c"]).transform(spark.createDataFrame([("a", 1), ("z", 2), (None, 3)], "c string, i int"))
    assert {r.i: r.c for r in rows.collect()} == {1: 0.5, 2: 0.0, 3: -1.0}


@pytest.fixture(scope="module")
def table(spark):
    n = 600
    value = lambda k: (F.xxhash64("id", F.lit(k)) % 1000 / 1000.0).alias(f"x{k}")
    rows = spark.range(n).select(F.col("id").alias("key"), *map(value, range(3)))
    return rows.withColumn("y", (F.col("x0") + F.col("x1") > 0).cast("int")).withColumn("part", F.lit("train")).withColumn("fold", (F.col("key") % 3 + 1).cast("int"))


def forest_scores(table, partitions):
    data = training.TrainingData(table.repartition(partitions), ["x0", "x1", "x2"], "key", "y")
    model = data.pipeline(training.fit_classifier(data, "random_forest", {"n_estimators": 5, "max_depth": 5}))
    return sorted(map(tuple, training.predict(model, table, ["key"]).collect()))


def test_forest_does_not_depend_on_input_partitions(table):
    assert forest_scores(table, 3) == forest_scores(table, 7)


def test_times_are_read_with_one_match_per_row(spark):
    # Odd times, made up for this test.
    texts = ["2025-02-28T23:59:58Z", "2025-02-30T00:00:00Z", "2025-02-28T24:00:00Z", "x2025-02-28T23:59:58Z", "2025-02-28 23:59:58", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_utc_text("t").cast("string").alias("read"))
    assert [r["read"] for r in rows.collect()] == ["2025-02-28 23:59:58", *[None] * 6]
    assert "regexp_extract" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_a_task_reads_little_of_a_large_table(spark, tmp_path):
    spark.range(0, 5_000_000, 1, 8).select(F.rand(3).alias("x")).write.parquet(f"{tmp_path}/wide.parquet")  # 40 MB
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert read_table(spark, str(tmp_path), "wide").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_task_takes_over_little_of_a_large_shuffle(spark):
    digests = spark.range(0, 3_000_000, 1, 8).select(F.unhex(F.sha2(F.col("id").cast("string"), 512)).alias("digest"))  # 190 MB
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        assert configure(spark) and digests.distinct().rdd.getNumPartitions() >= 12
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
