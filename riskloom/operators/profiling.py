"""Profiling: table shape, summaries, missing values, duplicates and distinct counts.

Every function takes a DataFrame and returns a small DataFrame of results.
Column-wise statistics are computed in one aggregate per table rather than
one pass per column, so the scan count does not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import is_missing, long_numeric, present
from riskloom.functions.ranking import exact_quantiles, top_k_per_group
from riskloom.schema import PROFILE_ID_COLUMNS


def _role(dtype: T.DataType) -> str:
    return "numeric" if isinstance(dtype, T.NumericType) else "categorical"


def _rows(columns: list[Column]) -> Column:
    return F.inline(F.array(*columns))


def profile_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, SQL type name, numeric or categorical role, row and column counts."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("_rows"))
    return counted.select(
        _rows([
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).cast("int").alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(_role(f.dataType)).alias("role"),
                F.col("_rows").alias("row_count"),
                F.lit(len(fields)).cast("int").alias("column_count"),
            )
            for i, f in enumerate(fields, start=1)
        ])
    )


def preview_rows(df: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the stated order, numbered from 1 in ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    ``n`` rows per partition, so no task sorts the table.
    """
    top = df.orderBy(*order_by).limit(n)
    numbered = top.withColumn("rank", F.row_number().over(_single_window(order_by)).cast("int"))
    return numbered.select("rank", *df.columns)


def _single_window(order_by: Sequence[Column]):
    from pyspark.sql import Window

    return Window.orderBy(*order_by)


def default_preview_order(time_col: str = "TransactionStartTime", key: str = "TransactionId") -> list[Column]:
    return [F.col(time_col).asc_nulls_last(), F.col(key).asc_nulls_last()]


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column.

    Moments come from one aggregate; quartiles from the exact distributed
    quantile helper. A column without values has count 0 and NULLs elsewhere.
    """
    columns = list(columns)
    long = long_numeric(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quarts = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    names = _names_frame(df, columns)
    out = names.join(moments, "column_name", "left").join(quarts, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def _names_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A tiny frame with one row per listed column name (built from literals, no data scan)."""
    spark = df.sparkSession
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def categorical_top_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """Distinct count and the ``k`` most frequent values of each text column that is not an identifier.

    Ties in frequency go to the smaller value in byte order. Value counts are a
    partial aggregate; the top-k is taken within hashed slices first.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, T.StringType) and f.name not in PROFILE_ID_COLUMNS]
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("_cv")
    ).select("_cv.column_name", "_cv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    top = top_k_per_group(counts, ["column_name"], [F.desc("count"), F.asc("value")], k, "value")
    return top.join(F.broadcast(distinct), "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "count", "distinct_count"
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count (NULL, or NaN in floating columns) and its percentage of all rows, per column."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    return agg.select(
        _rows([
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_m{i}").alias("missing_count"),
                F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_rows")).alias("missing_pct"),
            )
            for i, f in enumerate(fields)
        ])
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows minus distinct rows over ``columns`` (all by default); NULL equals NULL, NaN equals NaN."""
    columns = list(columns or df.columns)
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key column: rows minus distinct values, NULL counting as one value."""
    parts = []
    for key in keys:
        groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(key).alias("key_column"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_exprs(df: DataFrame, approx_rsd: float | None) -> list[Column]:
    out = []
    for i, f in enumerate(df.schema.fields):
        v = present(f.name, f.dataType) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        agg = F.count_distinct(v) if approx_rsd is None else F.approx_count_distinct(v, approx_rsd)
        out.append(agg.alias(f"_d{i}"))
    return out


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-missing values per column, ranked from fewest (ties by column name)."""
    fields = df.schema.fields
    agg = df.agg(*_distinct_exprs(df, None))
    long = agg.select(_rows([
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("distinct_count"))
        for i, f in enumerate(fields)
    ]))
    from pyspark.sql import Window

    return long.withColumn(
        "rank", F.row_number().over(Window.orderBy("distinct_count", "column_name")).cast("int")
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-missing values per column (relative std ``rsd``).

    Values are unpivoted to (column, 64-bit hash) so that one sketch per column
    group is merged, instead of one very wide aggregation buffer per table.
    ``+ 0.0`` folds -0.0 into 0.0 before hashing, as exact distinct counting does.
    """
    parts = []
    for f in df.schema.fields:
        v = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = present(v) + F.lit(0.0)
        parts.append(F.struct(F.lit(f.name).alias("column_name"),
                              F.when(v.isNotNull(), F.xxhash64(v)).alias("h")))
    long = df.select(F.explode(F.array(*parts)).alias("_c")).select("_c.column_name", "_c.h")
    est = long.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct_count"))
    return _names_frame(df, df.columns).join(est, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct_count", F.lit(0)).cast("bigint").alias("approx_distinct_count"))


def _metric(name: str, label: Column, value: Column) -> Column:
    return F.struct(F.lit(name).alias("metric"), label.cast("string").alias("label"), value.cast("double").alias("value"))


def _as_double(c: str) -> Column:
    return F.col(c).cast("double")


def profile_report(df: DataFrame, summary_columns: Sequence[str] = ("Amount", "Value")) -> DataFrame:
    """All profile results as (section, column_name, metric, label, value) rows."""
    d = _as_double
    overview = profile_overview(df)
    parts = [
        overview.select(F.lit("profile_overview").alias("section"), "column_name", F.explode(F.array(
            F.struct(F.lit("ordinal").alias("metric"), F.lit(None).cast("string").alias("label"), d("ordinal").alias("value")),
            _metric("data_type", F.col("data_type"), F.lit(None)),
            _metric("role", F.col("role"), F.lit(None)),
            _metric("row_count", F.lit(None), d("row_count")),
            _metric("column_count", F.lit(None), d("column_count")),
        )).alias("_m")),
    ]
    summary = numeric_summary(df, summary_columns)
    metrics = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    parts.append(summary.select(F.lit("numeric_summary").alias("section"), "column_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("label"), d(m).alias("value"))
        for m in metrics
    ])).alias("_m")))
    top = categorical_top_values(df)
    parts.append(top.select(F.lit("categorical_top_values").alias("section"), "column_name", F.struct(
        F.concat(F.lit("top_"), F.col("rank").cast("string")).alias("metric"),
        F.col("value").alias("label"), d("count").alias("value"),
    ).alias("_m")))
    parts.append(top.where(F.col("rank") == 1).select(
        F.lit("categorical_top_values").alias("section"), "column_name", F.struct(
            F.lit("distinct_count").alias("metric"), F.lit(None).cast("string").alias("label"),
            d("distinct_count").alias("value"),
        ).alias("_m")))
    miss = missing_values(df)
    parts.append(miss.select(F.lit("missing_values").alias("section"), "column_name", F.explode(F.array(
        F.struct(F.lit("missing_count").alias("metric"), F.lit(None).cast("string").alias("label"), d("missing_count").alias("value")),
        _metric("missing_pct", F.lit(None), d("missing_pct")),
    )).alias("_m")))
    dup = duplicate_rows(df)
    parts.append(dup.select(F.lit("duplicate_rows").alias("section"), F.lit(None).cast("string").alias("column_name"), F.struct(
        F.lit("duplicate_rows").alias("metric"), F.lit(None).cast("string").alias("label"), d("duplicate_rows").alias("value"),
    ).alias("_m")))
    dc = distinct_counts(df)
    parts.append(dc.select(F.lit("distinct_counts").alias("section"), "column_name", F.explode(F.array(
        F.struct(F.lit("distinct_count").alias("metric"), F.lit(None).cast("string").alias("label"), d("distinct_count").alias("value")),
        _metric("rank", F.lit(None), d("rank")),
    )).alias("_m")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "column_name", "_m.metric", "_m.label", "_m.value")
