"""Classification metrics and the exact ROC AUC, optionally per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ranking import ordered_positions


def classification_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, accuracy, and precision, recall and F1 of class 1 (0 when a denominator is 0)."""
    y, p = F.col(label), F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p == y).alias("_ok"),
        F.count_if((p == 1) & (y == 1)).alias("_tp"),
        F.count_if((p == 1) & (y == 0)).alias("_fp"),
        F.count_if((p == 0) & (y == 1)).alias("_fn"),
    ]
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    precision = F.coalesce(F.try_divide(F.col("_tp"), F.col("_tp") + F.col("_fp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp"), F.col("_tp") + F.col("_fn")), F.lit(0.0))
    out = agg.select(*by, "rows", F.try_divide(F.col("_ok"), F.col("rows")).cast("double").alias("accuracy"),
                     precision.cast("double").alias("precision"), recall.cast("double").alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return out.withColumn("f1_score", f1)


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), bucket: Column | None = None) -> DataFrame:
    """positives, negatives and the exact ROC AUC (tied scores count half); NULL with one class.

    AUC = sum over distinct scores of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    Negatives below each score come from the bucketed rank helper over the
    per-score counts, so no task sorts all scores. ``bucket`` may give ranges of the
    score, rising with it, that are known beforehand.
    """
    by = list(by)
    counts = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    ranked = ordered_positions(counts, score, by=by, weight="_neg", bucket=bucket, out="_neg_before")
    aggs = [
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_num"),
    ]
    agg = ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*by, F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), auc.alias("roc_auc"))


def leaderboard(scored: DataFrame, label: str, score: str, prediction: str, model: str = "model",
                order: str = "train_order") -> DataFrame:
    """One row per model: accuracy, precision, recall, f1_score and roc_auc on the same rows."""
    m = classification_metrics(scored, label, prediction, by=[model, order])
    a = roc_auc(scored, label, score, by=[model, order])
    return m.join(a.select(model, order, "roc_auc"), [model, order]).select(
        model, F.col(order).cast("int"), "accuracy", "precision", "recall", "f1_score", "roc_auc")


def best_model(board: DataFrame, model: str = "model", order: str = "train_order") -> DataFrame:
    """The model with the highest roc_auc, lower train order on ties; none when all are NULL."""
    return board.where(F.col("roc_auc").isNotNull() & ~F.isnan("roc_auc")).orderBy(
        F.desc("roc_auc"), F.asc(order)).limit(1).select(model, F.col(order).cast("int"), "roc_auc")
