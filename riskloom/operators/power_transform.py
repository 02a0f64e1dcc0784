"""Box-Cox transformation of skewed amounts, with its parameter fitted by maximum likelihood."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import present
from riskloom.functions.ranking import value_counts
from riskloom.session import shared_folder
from riskloom.sources.state import read_params, write_params

LOWEST, HIGHEST, FIRST_STEP, LAST_STEP = -5.0, 5.0, 0.1, 1e-5


class BoxCox:
    """Estimator of the power k of ((1 + x)^k - 1) / k for each of some columns with values of at least 0."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> BoxCoxModel:
        """Search all columns' powers together, on ever finer steps around the likeliest one.

        With y = ln(1 + x) and its mean m, the log-likelihood is -n / 2 times the logarithm of
        the variance of (exp(k (y - m)) - 1) / k, up to a constant, which stays exact for large x.
        A column with fewer than two distinct values gets power 1.
        """
        values = [F.struct(F.lit(c).alias("name"), F.log1p(present(F.col(c).cast("double"))).alias("y")) for c in self.columns]
        long = df.select(F.explode(F.array(*values)).alias("v")).select("v.*").where("y is not null")
        shared_folder(df.sparkSession)  # where checkpoints go
        counts = value_counts(long, "y", ["name"]).checkpoint()
        means = counts.groupBy("name").agg(F.count("*").alias("distinct"), (F.sum(F.col("y") * F.col("_n")) / F.sum("_n")).alias("mean")).where("distinct > 1")
        means = {r["name"]: r["mean"] for r in means.collect()}
        powers, step, reach = dict.fromkeys(means, 0.0), FIRST_STEP, round(HIGHEST / FIRST_STEP)
        while means and step > LAST_STEP / 2:
            tried = {c: [min(max(k + i * step, LOWEST), HIGHEST) for i in range(-reach, reach + 1)] for c, k in powers.items()}
            k = F.explode(F.create_map(*[x for c, v in tried.items() for x in (F.lit(c), F.array(*map(F.lit, v)))])[F.col("name")]).alias("k")
            d = F.col("y") - F.create_map(*[x for c, m in means.items() for x in (F.lit(c), F.lit(m))])[F.col("name")]
            moved = counts.where(F.col("name").isin(*means)).select("name", "_n", d.alias("d"), k)
            moved = moved.withColumn("g", F.when(F.abs("k") < 1e-12, F.col("d")).otherwise(F.expm1(F.col("k") * F.col("d")) / F.col("k")))
            n, total = F.sum("_n"), F.sum(F.col("_n") * F.col("g"))
            spread = moved.groupBy("name", "k").agg((F.sum(F.col("_n") * F.col("g") * F.col("g")) / n - (total / n) * (total / n)).alias("v"))
            best = spread.where("v > 0").groupBy("name").agg(F.min_by("k", F.struct("v", "k")).alias("k")).collect()
            powers.update({r["name"]: r["k"] for r in best})
            step, reach = step / 10, 10
        return BoxCoxModel({c: float(powers.get(c, 1.0)) for c in self.columns})


class BoxCoxModel:
    """Applies the fitted powers; missing values stay null and 0 stays 0."""

    def __init__(self, powers: dict[str, float]):
        self.powers = powers

    def expr(self, column: str) -> Column:
        y, k = F.log1p(present(F.col(column).cast("double"))), self.powers[column]
        return y if math.isclose(k, 0.0, abs_tol=1e-12) else F.expm1(y * k) / k

    def save(self, spark: SparkSession, path: str) -> None:
        write_params(spark, self.powers, path, overwrite=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoxCoxModel:
        return cls(read_params(spark, path))
