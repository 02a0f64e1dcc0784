"""First row per key, exact stratified train/test split and class-balanced folds.

Membership is a seeded hash order (md5 of seed and key) ranked within each
class by the bucketed rank helper, so it repeats for a seed and does not
depend on row order, partitioning or the number of executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ranking import ordered_positions

HASH_BUCKET_BITS = 10  # 1024 hash-prefix ranges per class


def first_row_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Each non-NULL key's first row in ``order`` (ties broken by the whole row).

    A ``min`` over a struct of (order, row) is an algebraic aggregate, so a key
    that holds a third of the rows is still reduced map-side, unlike a window.
    Order columns must sort NULLs where wanted (see ``nulls_last``).
    """
    cols = df.columns
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("_row"))
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ordered).alias("_b"))
    return best.select(*[F.col(f"_b._row.{c}").alias(c) for c in cols])


def nulls_last(col: str) -> list[Column]:
    """Order terms that sort ``col`` ascending with NULLs last, for ``first_row_per_key``."""
    return [F.col(col).isNull(), F.col(col)]


def _seeded_order(key: str, seed: int, salt: str) -> tuple[Column, Column]:
    """(md5 hex digest of seed and key, its first 60 bits as a number); both sort alike."""
    digest = F.md5(F.concat(F.lit(f"{seed}{salt}:"), F.col(key).cast("string")))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return digest, value


def seeded_class_rank(df: DataFrame, key: str, label: str, seed: int, salt: str = "") -> DataFrame:
    """Adds ``_class_rank``: 0-based position of the row within its class in seeded hash order."""
    digest, value = _seeded_order(key, seed, salt)
    keyed = df.withColumn("_md5", digest).withColumn("_h", value)
    ranked = ordered_positions(keyed, "_h", by=[label], tiebreak=["_md5", key],
                               bucket=F.shiftright(F.col("_h"), 60 - HASH_BUCKET_BITS), out="_class_rank")
    return ranked.drop("_md5", "_h")


def split_quotas(class_counts: dict, test_size: float) -> dict:
    """Training places per class: floor of each class's share of n_train, leftovers to the
    largest fractional remainders (smaller class value first on ties)."""
    n = sum(class_counts.values())
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    classes = sorted(class_counts)
    if any(class_counts[c] < 2 for c in classes):
        raise ValueError(f"every class needs at least 2 members to split; counts are {class_counts}")
    if n_test < len(classes) or n_train < len(classes):
        raise ValueError(f"a part would have fewer rows than the {len(classes)} classes (train {n_train}, test {n_test})")
    quotas = {c: n_train * class_counts[c] // n for c in classes}
    remainders = {c: n_train * class_counts[c] % n for c in classes}
    leftover = n_train - sum(quotas.values())
    for c in sorted(classes, key=lambda c: (-remainders[c], c))[:leftover]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``part`` ('train' or 'test') with exact per-class quotas and seeded membership."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if None in counts:
        raise ValueError(f"the class column {label!r} has NULL values")
    quotas = split_quotas(counts, test_size)
    quota = None
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)) if quota is None else quota.when(F.col(label) == F.lit(c), F.lit(q))
    ranked = seeded_class_rank(df, key, label, seed)
    part = F.when(F.col("_class_rank") < quota, F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn("part", part).drop("_class_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` (1..k): within each class, fold sizes differ by at most one."""
    ranked = seeded_class_rank(df, key, label, seed, salt=":fold")
    return ranked.withColumn("fold", (F.pmod(F.col("_class_rank"), F.lit(k)) + 1).cast("int")).drop("_class_rank")
