"""Exact ranks, positions and quantiles without a single-partition window.

An unpartitioned window sorts the whole input in one task. These helpers
split each group's ordered values into about ``num_buckets`` ranges instead:

1. approximate quantiles of the ordering value give range bounds
   (a bounded array per group, computed with a mergeable sketch);
2. a balanced ``CASE`` tree maps each row to its range (whole-stage codegen,
   deterministic, so re-executed tasks agree);
3. range totals (at most groups x buckets rows) give running offsets;
4. a window partitioned by group and range finishes the exact count.

Each range holds about 1/num_buckets of a group's distinct values, so a hot
value that holds a third of all rows is still one row of a value-count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_folder

DEFAULT_BUCKETS = 128


def _search_tree(value: Column, bounds: list, offset: int) -> Column:
    """Number of ``bounds`` (sorted, distinct) that are <= value, as a balanced CASE tree."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    return F.when(value < F.lit(bounds[mid]), _search_tree(value, bounds[:mid], offset)).otherwise(
        _search_tree(value, bounds[mid + 1 :], offset + mid + 1)
    )


def range_bucket(df: DataFrame, value: str, by: Sequence[str] = (), num_buckets: int = DEFAULT_BUCKETS,
                 accuracy: int = 10000) -> Column:
    """A column that maps rows to ordered ranges of ``value`` within each ``by`` group.

    Bounds come from ``percentile_approx``; the driver receives at most
    ``num_buckets`` bounds per group.
    """
    probs = [i / num_buckets for i in range(1, num_buckets)]
    agg = F.percentile_approx(F.col(value), probs, accuracy).alias("_bounds")
    rows = (df.groupBy(*by).agg(agg) if by else df.agg(agg)).collect()
    branches = None
    for row in rows:
        bounds = sorted({b for b in (row["_bounds"] or []) if b is not None})
        tree = _search_tree(F.col(value), bounds, 0)
        if not by:
            return tree
        cond = F.lit(True)
        for c in by:
            cond = cond & F.col(c).eqNullSafe(F.lit(row[c]))
        branches = F.when(cond, tree) if branches is None else branches.when(cond, tree)
    if branches is None:
        return F.lit(0)
    return branches.otherwise(F.lit(0))


def ordered_positions(df: DataFrame, value: str, *, by: Sequence[str] = (), weight: str | None = None,
                      tiebreak: Sequence[str] = (), bucket: Column | None = None,
                      num_buckets: int = DEFAULT_BUCKETS, out: str = "rows_before") -> DataFrame:
    """Add ``out``: the total ``weight`` (1 per row if None) of the rows of the same
    ``by`` group that come strictly before the row in (value, *tiebreak) order.

    (value, *tiebreak) must be unique within a group, as in a value-count table.
    ``bucket`` may supply an order-preserving range column (e.g. a hash prefix);
    otherwise one is derived from approximate quantile bounds, after the input
    is checkpointed (``spark.checkpoint.dir`` must be set).
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    if bucket is None:
        # The input is read three times (bounds, range totals, windows); a reliable
        # checkpoint in the shared checkpoint folder stores it once and cuts its lineage.
        shared_folder(df.sparkSession)  # where checkpoints go
        df = df.checkpoint(eager=True)
        bucket = range_bucket(df, value, by, num_buckets)
    bucketed = df.withColumn("_bucket", bucket)
    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum(w).alias("_bucket_weight"))
    before_bucket = (Window.partitionBy(*by) if by else Window).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *by, "_bucket", F.coalesce(F.sum("_bucket_weight").over(before_bucket), F.lit(0)).alias("_offset")
    )
    within = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(F.col(value), *[F.col(c) for c in tiebreak])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = bucketed.join(F.broadcast(offsets), [*by, "_bucket"])
    return joined.withColumn(out, F.col("_offset") + F.coalesce(F.sum(w).over(within), F.lit(0))).drop(
        "_bucket", "_offset"
    )


def value_counts(long_df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """One row per (group, distinct value) with its row count ``_n``."""
    agg = F.sum(weight).alias("_n") if weight else F.count(F.lit(1)).alias("_n")
    return long_df.groupBy(*by, value).agg(agg)


def average_ranks(long_df: DataFrame, value: str, by: Sequence[str] = (), descending: bool = False,
                  num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Average rank (1-based, ties share rows_before + (ties + 1) / 2) of each distinct value.

    Returns (by..., value, _n, rank). NULL values take no rank.
    """
    vals = long_df.where(F.col(value).isNotNull())
    counts = value_counts(vals, value, by)
    key = "_key"
    counts = counts.withColumn(key, -F.col(value) if descending else F.col(value))
    pos = ordered_positions(counts, key, by=by, weight="_n", num_buckets=num_buckets)
    return pos.select(
        *by, value, "_n", (F.col("rows_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias("rank")
    )


def exact_quantiles(long_df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles with linear interpolation: the p-quantile sits at position p*(n-1)
    of the sorted non-null values, counting from 0.

    Returns one row per group with ``n`` and ``q0``, ``q1``, ... for ``probs`` in order
    (NULL quantiles for a group without values are not produced; join as needed).
    """
    by = list(by)
    vals = long_df.where(F.col(value).isNotNull())
    # Positions and totals both follow from the value counts, which are stored so that the values are read once.
    shared_folder(long_df.sparkSession)  # where checkpoints go
    counts = value_counts(vals, value, by).checkpoint(eager=True)
    pos = ordered_positions(counts, value, by=by, weight="_n", bucket=range_bucket(counts, value, by, num_buckets))
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("n"))
    targets = totals.select(
        *by, "n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_pi", "_p")
    ).withColumn("_h", F.col("_p") * (F.col("n") - 1))
    targets = targets.withColumn("_k0", F.floor("_h")).withColumn("_frac", F.col("_h") - F.col("_k0"))
    targets = targets.withColumn("_k1", F.least(F.col("_k0") + 1, F.col("n") - 1))
    ends = targets.select(
        *by, "n", "_pi", "_frac", F.explode(F.array(
            F.struct(F.lit(0).alias("_which"), F.col("_k0").alias("_k")),
            F.struct(F.lit(1).alias("_which"), F.col("_k1").alias("_k")),
        )).alias("_e")
    ).select(*by, "n", "_pi", "_frac", "_e._which", "_e._k")
    p_, e_ = pos.alias("_pos"), F.broadcast(ends.alias("_end"))
    cond = [F.col(f"_pos.{c}") == F.col(f"_end.{c}") for c in by] + [
        F.col("_end._k") >= F.col("_pos.rows_before"),
        F.col("_end._k") < F.col("_pos.rows_before") + F.col("_pos._n"),
    ]
    hits = p_.join(e_, cond).select(
        *[F.col(f"_end.{c}").alias(c) for c in by], F.col("_end.n").alias("n"), F.col("_end._pi").alias("_pi"),
        F.col("_end._frac").alias("_frac"), F.col("_end._which").alias("_which"), F.col(f"_pos.{value}").alias("_v"),
    )
    per_p = hits.groupBy(*by, "n", "_pi").agg(
        F.max(F.when(F.col("_which") == 0, F.col("_v"))).cast("double").alias("_v0"),
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).cast("double").alias("_v1"),
        F.first("_frac").alias("_frac"),
    ).withColumn("_q", F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
    wide = per_p.groupBy(*by, "n").agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return wide


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, salt_col: str,
                    salt_buckets: int = 256, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered 1..k in ``rank_col``.

    Rows are first cut to the top ``k`` of each (group, hash of ``salt_col``) slice,
    so no task ever sorts a whole group; the global top ``k`` is always among them.
    """
    by = list(by)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
    first = Window.partitionBy(*by, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*by).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
