"""Distributions and outliers of numeric and text columns.

Each function returns a table of the numbers a chart would show (histogram
bins, density curves, frequency tables, correlations, box-plot statistics)
or applies the 1.5 x IQR outlier rule. Per-column scalars that later steps
need (ranges, fences) are small and are broadcast or inlined as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import long_numeric, present
from riskloom.functions.ranking import exact_quantiles

HIST_BINS = 30
KDE_POINTS = 200
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def _ranges(long: DataFrame) -> DataFrame:
    """Per column: n, min, max, sample std, and the plotting range lo..hi (v +- 0.5 when constant)."""
    s = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"), F.stddev_samp("v").alias("s")
    )
    const = F.col("mn") == F.col("mx")
    return s.select(
        "column_name", "n", "mn", "mx", "s",
        F.when(const, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(const, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = HIST_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the max falls in the last bin.

    Empty bins are listed with count 0; a column without values gives no rows.
    """
    long = long_numeric(df, columns)
    ranges = _ranges(long)
    b = F.lit(bins)
    binned = long.join(F.broadcast(ranges.select("column_name", "lo", "hi")), "column_name").select(
        "column_name",
        F.least(b, F.lit(1) + F.floor(b * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")))).cast("int").alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), b)).alias("bin"))
    width = F.col("hi") - F.col("lo")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width / b).alias("bin_start"),
        (F.col("lo") + F.col("bin") * width / b).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _kde_grid(ranges: DataFrame, points: int, bins: int) -> DataFrame:
    """The evaluation grid of eligible columns (n >= 2, not constant) with bandwidth and count scale."""
    eligible = ranges.where((F.col("n") >= 2) & (F.col("mn") < F.col("mx")))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    g = eligible.select("column_name", "lo", "hi", "n", h.alias("h"))
    return g.select(
        "column_name", "h", "lo", "hi",
        ((F.col("hi") - F.col("lo")) / (F.lit(float(bins)) * F.col("h"))).alias("scale"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
    ).withColumn("x", F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(points - 1))


def _kde_sum(masses: DataFrame, grid: DataFrame) -> DataFrame:
    """density_count at each grid point from (column_name, v, w) point masses.

    The grid is bounded (``points`` rows per column) and broadcast; masses are
    pre-aggregated per distinct value, so each mass meets each grid point once.
    """
    g = F.broadcast(grid.select("column_name", "point", "x", "h", "scale"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    contrib = masses.join(g, "column_name").select(
        "column_name", "point", "x", "scale", (F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("_c")
    )
    summed = contrib.groupBy("column_name", "point", "x", "scale").agg(F.sum("_c").alias("_s"))
    return summed.select(
        "column_name", F.col("point").cast("int"), "x",
        (F.col("scale") * F.col("_s") / F.lit(SQRT_2PI)).alias("density_count"),
    )


def kde_curve(df: DataFrame, columns: Sequence[str], points: int = KDE_POINTS, bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth s * n^(-1/5)) on ``points`` points from min to max,
    scaled to the counts of a ``bins``-bin histogram. Columns with fewer than two values or one
    distinct value give no rows.
    """
    long = long_numeric(df, columns)
    grid = _kde_grid(_ranges(long), points, bins)
    masses = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _kde_sum(masses, grid)


def approx_kde_curve(df: DataFrame, columns: Sequence[str], points: int = KDE_POINTS, bins: int = HIST_BINS,
                     nodes_per_bandwidth: int = 100) -> DataFrame:
    """The kernel density curve of ``kde_curve`` from linearly binned values.

    Each value's count is split between the two nearest nodes of a grid with
    spacing h / ``nodes_per_bandwidth``. The work per column is bounded by the
    number of occupied nodes instead of the number of distinct values, and the
    error per value is at most (spacing/h)^2 / 8 times the kernel's curvature.
    """
    long = long_numeric(df, columns)
    ranges = _ranges(long)
    grid = _kde_grid(ranges, points, bins)
    bw = grid.select("column_name", "h", "lo").distinct()
    delta = F.col("h") / F.lit(float(nodes_per_bandwidth))
    t = (F.col("v") - F.col("lo")) / delta
    located = long.join(F.broadcast(bw), "column_name").select(
        "column_name", "lo", delta.alias("d"), F.floor(t).alias("j"), (t - F.floor(t)).alias("f")
    )
    split = located.select("column_name", "lo", "d", F.explode(F.array(
        F.struct(F.col("j").alias("node"), (F.lit(1.0) - F.col("f")).alias("w")),
        F.struct((F.col("j") + 1).alias("node"), F.col("f").alias("w")),
    )).alias("_m")).select("column_name", "lo", "d", "_m.node", "_m.w")
    masses = split.groupBy("column_name", "lo", "d", "node").agg(F.sum("w").alias("w")).select(
        "column_name", (F.col("lo") + F.col("node") * F.col("d")).alias("v"), "w"
    ).where(F.col("w") > 0)
    out = _kde_sum(masses, grid)
    return out.withColumn("density_count", F.greatest(F.col("density_count"), F.lit(0.0)))


def category_frequencies(df: DataFrame, max_distinct: int = 30) -> tuple[DataFrame, DataFrame]:
    """Frequency tables of the text columns with at most ``max_distinct`` distinct non-null values.

    Returns (counts, skipped): counts has (column_name, value, count); skipped
    lists the other text columns with their distinct counts.
    """
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("_cv")).select("_cv.column_name", "_cv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    kept = distinct.where(F.col("distinct_count") <= max_distinct).select("column_name")
    skipped = distinct.where(F.col("distinct_count") > max_distinct)
    return counts.join(F.broadcast(kept), "column_name", "left_semi"), skipped


def category_counts(df: DataFrame, max_distinct: int = 30) -> DataFrame:
    return category_frequencies(df, max_distinct)[0]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over the rows where both are present.

    Computed from co-moments in a single aggregate; NULL for fewer than two
    rows or a constant column, clamped to [-1, 1], and exactly 1 on the diagonal.
    Columns without any value are left out; fewer than two columns give no rows.
    """
    counts = df.agg(*[F.count(present(F.col(c).cast("double"))).alias(c) for c in columns]).first()
    cols = [c for c in columns if counts[c] > 0]
    spark = df.sparkSession
    if len(cols) < 2:
        return spark.createDataFrame([], "column_a string, column_b string, correlation double")
    vals = {c: present(F.col(c).cast("double")) for c in cols}
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            k = len(pairs)
            pairs.append((a, b))
            aggs += [
                F.regr_count(vals[b], vals[a]).alias(f"n{k}"),
                F.regr_sxy(vals[b], vals[a]).alias(f"sxy{k}"),
                F.regr_sxx(vals[b], vals[a]).alias(f"sxx{k}"),
                F.regr_syy(vals[b], vals[a]).alias(f"syy{k}"),
            ]
    moments = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"sxy{k}"), F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}")))
        r = F.when(F.col(f"n{k}") >= 2, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("correlation")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), r.alias("correlation")))
    return moments.select(F.inline(F.array(*structs)))


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Exact interpolated Q1 and Q3, IQR and the fences Q1 - k*IQR and Q3 + k*IQR per column.

    A column without values gives a row of NULLs.
    """
    q = exact_quantiles(long_numeric(df, columns), "v", [0.25, 0.75], by=["column_name"])
    return _fences_from(q.select("column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3")), df, columns, k)


def _fences_from(q: DataFrame, df: DataFrame, columns: Sequence[str], k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return _names(df, columns).join(q, "column_name", "left").select(
        "column_name", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def approx_iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error about n/``accuracy``) and their fences."""
    long = long_numeric(df, columns)
    q = long.groupBy("column_name").agg(F.percentile_approx("v", [0.25, 0.75], accuracy).alias("_q")).select(
        "column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")
    )
    return _fences_from(q, df, columns, k)


def box_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """n, quartiles, whisker ends (most extreme values within the fences) and outlier count per column."""
    long = long_numeric(df, columns)
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"]).select(
        "column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", iqr.alias("iqr"), (F.col("q1") - F.lit(k) * iqr).alias("lf"),
                      (F.col("q3") + F.lit(k) * iqr).alias("uf"))
    v = F.col("v")
    inside = (v >= F.col("lf")) & (v <= F.col("uf"))
    ends = long.join(F.broadcast(fences.select("column_name", "lf", "uf")), "column_name").groupBy("column_name").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if((v < F.col("lf")) | (v > F.col("uf"))).alias("outlier_count"),
    )
    return fences.join(ends, "column_name").select(
        "column_name", F.col("n").cast("bigint"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outlier_count").cast("bigint"),
    )


def outside(col: str, lower: float | None, upper: float | None) -> Column:
    """True when the value lies strictly outside [lower, upper]; False when missing or on a fence."""
    v = present(F.col(col).cast("double"))
    if lower is None or upper is None:
        return F.lit(False)
    return F.coalesce((v < F.lit(lower)) | (v > F.lit(upper)), F.lit(False))


def fence_values(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """The two fences of one column, as driver scalars for inlining into later plans."""
    row = iqr_fences(df, [col], k).first()
    return row["lower_fence"], row["upper_fence"]


def flag_outliers(df: DataFrame, columns: Sequence[str], key: str = "TransactionId", k: float = 1.5) -> DataFrame:
    """Per row: the key, the columns and a ``<column>_outlier`` flag per column (lower-case name)."""
    fences = {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in iqr_fences(df, columns, k).collect()}
    return df.select(key, *columns, *[
        outside(c, *fences[c]).alias(f"{c.lower()}_outlier") for c in columns
    ])


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> tuple[DataFrame, list[dict]]:
    """Drop rows strictly outside each column's fences, column by column.

    Each later column's fences come from the rows the earlier steps kept.
    Missing values and values on a fence are kept. Returns the kept rows and
    one report entry per step (rows before, removed and left, fences used).
    """
    report = []
    current = df
    for step, col in enumerate(columns, start=1):
        lower, upper = fence_values(current, col, k)
        flag = outside(col, lower, upper)
        counts = current.agg(F.count(F.lit(1)).alias("before"), F.count_if(flag).alias("removed")).first()
        report.append({
            "step": step, "column_name": col, "rows_before": counts["before"], "rows_removed": counts["removed"],
            "rows_left": counts["before"] - counts["removed"],
            "pct_removed": (100.0 * counts["removed"] / counts["before"]) if counts["before"] else None,
            "lower_fence": lower, "upper_fence": upper,
        })
        current = current.where(~flag)
    return current, report


REPORT_SCHEMA = (
    "step int, column_name string, rows_before bigint, rows_removed bigint, rows_left bigint, "
    "pct_removed double, lower_fence double, upper_fence double"
)


def removal_report_frame(spark, report: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["step"], r["column_name"], r["rows_before"], r["rows_removed"], r["rows_left"], r["pct_removed"],
          r["lower_fence"], r["upper_fence"]) for r in report],
        REPORT_SCHEMA,
    )


def eda_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All distribution and fence results as (section, column_name, item, metric, value) rows."""
    def long(frame: DataFrame, section: str, col: str, item: Column, metrics: Sequence[str]) -> DataFrame:
        return frame.select(
            F.lit(section).alias("section"), F.col(col).alias("column_name"), item.cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("_m"),
        ).select("section", "column_name", "item", "_m.metric", "_m.value")

    none = F.lit(None).cast("string")
    parts = [
        long(histogram(df, columns), "histogram", "column_name", F.col("bin"), ["bin_start", "bin_end", "count"]),
        long(kde_curve(df, columns), "kde_curve", "column_name", F.col("point"), ["x", "density_count"]),
        long(category_counts(df), "category_counts", "column_name", F.col("value"), ["count"]),
        long(correlation_matrix(df, columns), "correlation_matrix", "column_a", F.col("column_b"), ["correlation"]),
        long(box_stats(df, columns), "box_stats", "column_name", none,
             ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"]),
        long(iqr_fences(df, columns), "iqr_fences", "column_name", none,
             ["q1", "q3", "iqr", "lower_fence", "upper_fence"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
