"""Recency, frequency and monetary value per customer, and their rank score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import event_time, present
from riskloom.functions.ranking import average_ranks

SECONDS_PER_DAY = 86400


def rfm_metrics(df: DataFrame, key: str = "CustomerId", time_col: str = "TransactionStartTime",
                amount: str = "Amount", id_col: str | None = None) -> DataFrame:
    """Per customer: Recency, whole 24-hour periods from its latest time to the snapshot
    (the table's latest time plus one day), so at least 1; Frequency, its rows (non-NULL
    ``id_col`` values when given); Monetary, the sum of its amounts above 0, else 0.

    The snapshot is one global maximum, inlined as a literal; the rest is one
    grouped aggregate whose partial buffers absorb hot customers.
    """
    ts = event_time(df, time_col)
    latest = df.agg(F.max(ts).alias("m")).first()["m"]
    a = present(F.col(amount).cast("double"))
    freq = F.count(F.col(id_col)) if id_col else F.count(F.lit(1))
    per = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(ts).alias("_last"), freq.alias("Frequency"), F.sum(F.when(a > 0, a)).alias("_m"))
    if latest is None:
        recency = F.lit(None).cast("bigint")
    else:
        snapshot = F.lit(latest).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        recency = F.floor(F.timestamp_diff("SECOND", F.col("_last"), snapshot) / F.lit(SECONDS_PER_DAY)).cast("bigint")
    return per.select(
        key, recency.alias("Recency"), F.col("Frequency").cast("bigint"),
        F.coalesce(F.col("_m"), F.lit(0.0)).alias("Monetary"),
    )


def rfm_score(rfm: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Adds RFM_Score: average rank of Recency descending + Frequency ascending + Monetary ascending.

    Ranks are exact average ranks over all customers (NULL Recency takes no
    rank and makes the score NULL), computed on value counts with the bucketed
    rank helper, never in a single-task window.
    """
    long = rfm.select(key, F.explode(F.array(
        F.struct(F.lit("Recency").alias("metric"), (-F.col("Recency")).cast("double").alias("v")),
        F.struct(F.lit("Frequency").alias("metric"), F.col("Frequency").cast("double").alias("v")),
        F.struct(F.lit("Monetary").alias("metric"), F.col("Monetary").cast("double").alias("v")),
    )).alias("_m")).select(key, "_m.metric", "_m.v")
    ranks = average_ranks(long, "v", by=["metric"]).select("metric", "v", "rank")
    ranked = long.join(ranks, ["metric", "v"], "left")
    score = ranked.groupBy(key).agg(
        F.when(F.count("rank") == 3, F.sum("rank")).alias("RFM_Score"))
    return rfm.join(score, key, "left").select(*rfm.columns, "RFM_Score")
