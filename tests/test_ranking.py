"""The bucketed rank helpers against brute force on inputs with ties and NULLs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.ranking import average_ranks, exact_quantiles, ordered_positions, top_k_per_group


def _values(seed, n=3000):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = rng.choice(["a", "b", "c"])
        v = rng.choice([None, rng.randint(0, 50), rng.random() * 1000, 7.0])
        out.append((i, g, None if v is None else float(v)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rows = _values(seed)
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], by=["g"], num_buckets=16).collect()}
    for g in "abc":
        vals = np.array([v for _, gg, v in rows if gg == g and v is not None])
        for i, p in enumerate([0.0, 0.25, 0.5, 0.9, 1.0]):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p, method="linear"), rel=1e-12)
        assert got[g]["n"] == len(vals)


def test_average_ranks_match_brute_force(spark):
    rows = _values(3, 800)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {(r["g"], r["v"]): r["rank"] for r in average_ranks(df, "v", by=["g"], num_buckets=8).collect()}
    for g in "abc":
        vals = sorted(v for _, gg, v in rows if gg == g and v is not None)
        for v in set(vals):
            before = sum(1 for x in vals if x < v)
            ties = sum(1 for x in vals if x == v)
            assert got[(g, v)] == before + (ties + 1) / 2


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v long")
    a = {r["id"]: r["rows_before"] for r in ordered_positions(df.repartition(3), "v", tiebreak=["id"]).collect()}
    b = {r["id"]: r["rows_before"] for r in ordered_positions(df.repartition(11), "v", tiebreak=["id"], num_buckets=5).collect()}
    assert a == b
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert all(a[r[0]] == i for i, r in enumerate(order))


def test_top_k_per_group(spark):
    rows = [("x", f"v{i}", i % 13) for i in range(500)] + [("y", "only", 3)]
    df = spark.createDataFrame(rows, "g string, value string, count long")
    top = top_k_per_group(df, ["g"], [F.desc("count"), F.asc("value")], 3, "value", salt_buckets=8).collect()
    got = {(r["g"], r["rank"]): r["value"] for r in top}
    expected = sorted([r for r in rows if r[0] == "x"], key=lambda r: (-r[2], r[1]))[:3]
    assert [got[("x", i)] for i in (1, 2, 3)] == [r[1] for r in expected]
    assert got[("y", 1)] == "only" and ("y", 2) not in got


def test_quantiles_read_the_values_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    values = spark.range(1000).select(F.col("id").cast("double").alias("v")).mapInArrow(counted, "v double")
    assert exact_quantiles(values, "v", [0.5]).first()["q0"] == 499.5
    assert read.value == 1000
