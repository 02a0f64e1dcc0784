"""Feature stages: customer aggregates, date parts, id removal, mode imputation,
weight of evidence and standard scaling.

Each learning stage is an estimator (``fit(df) -> model``) and a model
(``transform(df)``, ``save(path)``, ``load(spark, path)``), so it can be fitted
once and applied unchanged to later batches and streams. Fitted scalars are
inlined into plans as literals; lookup tables stay DataFrames and are joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import event_time, present
from riskloom.functions.ranking import exact_quantiles
from riskloom.schema import AGGREGATE_COLUMNS, DATE_PART_COLUMNS, DROPPED_ID_COLUMNS
from riskloom.sources.state import read_params, write_params, write_table


# ---------------------------------------------------------------- aggregates

def customer_aggregates(df: DataFrame, key: str = "CustomerId", amount: str = "Amount") -> DataFrame:
    """Per customer: sum, mean, count and sample std of the non-missing amounts; undefined results are 0.

    All four are algebraic, so the shuffle carries one partial row per customer
    and map task even when one customer holds a large share of the rows.
    """
    a = present(F.col(amount).cast("double"))
    stats = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(a).alias("Total_Transaction_Amount"),
        F.avg(a).alias("Average_Transaction_Amount"),
        F.count(a).alias("Transaction_Count"),
        F.stddev_samp(a).alias("Std_Dev_Transaction_Amount"),
    )
    return stats.select(
        key,
        F.coalesce("Total_Transaction_Amount", F.lit(0.0)).alias("Total_Transaction_Amount"),
        F.coalesce("Average_Transaction_Amount", F.lit(0.0)).alias("Average_Transaction_Amount"),
        F.col("Transaction_Count").cast("bigint").alias("Transaction_Count"),
        F.coalesce(F.nanvl("Std_Dev_Transaction_Amount", F.lit(0.0)), F.lit(0.0)).alias("Std_Dev_Transaction_Amount"),
    )


def debit_credit_features(df: DataFrame, key: str = "CustomerId", amount: str = "Amount", value: str = "Value") -> DataFrame:
    """Per customer: money spent, money received and total value, each also as a robustly scaled logarithm.

    ``<total>_Scaled`` is ln(1 + total) minus its median over all customers, divided by the
    interquartile range unless that is 0. Missing amounts are ignored; an empty sum is 0.
    """
    a, v = (present(F.col(c).cast("double")) for c in (amount, value))
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("Debit_Total"),
        F.coalesce(F.sum(F.when(a < 0, -a)), F.lit(0.0)).alias("Credit_Total"),
        F.coalesce(F.sum(F.abs(v)), F.lit(0.0)).alias("Value_Total"),
    )
    names = ["Debit_Total", "Credit_Total", "Value_Total"]
    logs = totals.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.log1p(c).alias("y")) for c in names])).alias("x"))
    quartiles = {r["name"]: r for r in exact_quantiles(logs.select("x.*"), "y", [0.25, 0.5, 0.75], by=["name"]).collect()}
    scaled = []
    for c in names:
        q = quartiles.get(c)  # there are none if there are no customers
        middle, spread = (q["q1"], q["q2"] - q["q0"]) if q else (0.0, 0.0)
        scaled.append(((F.log1p(c) - F.lit(middle)) / F.lit(spread or 1.0)).alias(f"{c}_Scaled"))
    return totals.select(key, *names, *scaled)


class CustomerAggregates:
    """Estimator of the per-customer amount statistics."""

    def __init__(self, key: str = "CustomerId", amount: str = "Amount"):
        self.key, self.amount = key, amount

    def fit(self, df: DataFrame) -> "CustomerAggregatesModel":
        return CustomerAggregatesModel(customer_aggregates(df, self.key, self.amount), self.key)


class CustomerAggregatesModel:
    """Adds the fitted statistics to each row; customers the fit never saw, and NULL keys, get 0."""

    def __init__(self, table: DataFrame, key: str = "CustomerId"):
        self.table, self.key = table, key

    def transform(self, df: DataFrame) -> DataFrame:
        # A left equi-join on the customer key: adaptive execution broadcasts the
        # table when it is small at run time and splits skewed keys otherwise.
        joined = df.join(self.table, self.key, "left")
        fill = {c: 0 for c in AGGREGATE_COLUMNS}
        out = joined.fillna(fill, subset=AGGREGATE_COLUMNS)
        return out.select(*df.columns, *AGGREGATE_COLUMNS)

    def save(self, path: str, overwrite: bool = False) -> None:
        write_table(self.table, f"{path}/table", overwrite)
        write_params(self.table.sparkSession, {"key": self.key}, f"{path}/params", overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CustomerAggregatesModel":
        p = read_params(spark, f"{path}/params")
        return cls(spark.read.parquet(f"{path}/table"), p["key"])


# ---------------------------------------------------------------- date parts, id removal

class DateParts:
    """Adds hour, day of month, month and year of the event time and drops the time column.

    Text times are read as written (yyyy-MM-ddTHH:mm:ssZ, no zone shift);
    missing or malformed times give NULL parts. Absent time column: no change.
    """

    def __init__(self, time_col: str = "TransactionStartTime", keep_source: bool = False):
        self.time_col, self.keep_source = time_col, keep_source

    def transform(self, df: DataFrame) -> DataFrame:
        if self.time_col not in df.columns:
            return df
        ts = event_time(df, self.time_col)
        out = df.withColumn("_ts", ts).withColumns({
            "Transaction_Hour": F.hour("_ts"),
            "Transaction_Day": F.dayofmonth("_ts"),
            "Transaction_Month": F.month("_ts"),
            "Transaction_Year": F.year("_ts"),
        }).drop("_ts")
        return out if self.keep_source else out.drop(self.time_col)


class DropColumns:
    """Drops the listed columns that are present (by default the six transaction identifiers)."""

    def __init__(self, columns: Sequence[str] = tuple(DROPPED_ID_COLUMNS)):
        self.columns = list(columns)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in self.columns if c in df.columns])


# ---------------------------------------------------------------- mode imputation

def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent non-missing value of each column; ties go to the smallest value
    (numeric order for numbers, byte order for text). Columns without values map to None.

    One value-count aggregate per column type; the per-column arg-max is an
    algebraic ``min(struct(-count, value))``, so no group is collected.
    """
    by_type: dict[str, list[str]] = {}
    for f in df.schema.fields:
        if f.name in columns:
            by_type.setdefault(f.dataType.simpleString(), []).append(f.name)
    modes: dict[str, object] = {c: None for c in columns}
    for dtype, cols in by_type.items():
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), present(F.col(c), df.schema[c].dataType).alias("value"))
            for c in cols
        ])).alias("_cv")).select("_cv.column_name", "_cv.value").where(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("value").alias("v"))).alias("_b"))
        for row in best.select("column_name", "_b.v").collect():
            modes[row["column_name"]] = row["v"]
    return modes


class ModeImputer:
    """Estimator of per-column most frequent values (NULL and NaN are missing)."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = [c for c in self.columns if c in df.columns]
        types = {c: df.schema[c].dataType.simpleString() for c in cols}
        return ModeImputerModel(column_modes(df, cols), types)


class ModeImputerModel:
    """Replaces each missing value by its column's fitted mode; a column without a mode stays as is."""

    def __init__(self, modes: dict[str, object], types: dict[str, str]):
        self.modes, self.types = modes, types

    def transform(self, df: DataFrame) -> DataFrame:
        repl = {}
        for c, v in self.modes.items():
            if c not in df.columns or v is None:
                continue
            dtype = df.schema[c].dataType
            missing = F.col(c).isNull()
            if isinstance(dtype, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(F.col(c))
            repl[c] = F.when(missing, F.lit(v).cast(dtype)).otherwise(F.col(c))
        return df.withColumns(repl) if repl else df

    def save(self, path: str, spark: SparkSession, overwrite: bool = False) -> None:
        write_params(spark, {"modes": self.modes, "types": self.types}, path, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModeImputerModel":
        p = read_params(spark, path)
        return cls(p["modes"], p["types"])


# ---------------------------------------------------------------- weight of evidence

def woe_table(df: DataFrame, columns: Sequence[str], target: str = "FraudResult") -> DataFrame:
    """Smoothed weight of evidence of every value (as text, NULL its own value) of ``columns``.

    woe = ln(((bad + 1) / (B + 2)) / ((good + 1) / (G + 2))), 0 for a value held by one row.
    Fails when the target lacks either class.
    """
    y = F.col(target)
    totals = df.agg(F.count_if(y == 1).alias("B"), F.count_if(y == 0).alias("G")).first()
    if not totals["B"] or not totals["G"]:
        raise ValueError(f"weight of evidence needs both classes 0 and 1 in {target!r}; "
                         f"found {totals['B']} ones and {totals['G']} zeros")
    big_b, big_g = float(totals["B"]), float(totals["G"])
    long = df.select(target, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_cv")).select("_cv.column_name", "_cv.value", target)
    counts = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(target) == 1).alias("bad"))
    woe = F.log(((F.col("bad") + 1) / F.lit(big_b + 2)) / ((F.col("good") + 1) / F.lit(big_g + 2)))
    return counts.withColumn("good", F.col("rows") - F.col("bad")).select(
        "column_name", "value", "rows", "bad", "good",
        F.when(F.col("rows") == 1, F.lit(0.0)).otherwise(woe).alias("woe"),
    )


class WoeEncoder:
    """Estimator of the weight-of-evidence table of categorical columns against a 0/1 target."""

    def __init__(self, columns: Sequence[str], target: str = "FraudResult"):
        self.columns, self.target = list(columns), target

    def fit(self, df: DataFrame) -> "WoeEncoderModel":
        return WoeEncoderModel(woe_table(df, self.columns, self.target), self.columns)


class WoeEncoderModel:
    """Replaces each value by its fitted WoE (DOUBLE, same column name); unseen values get 0,
    NULL gets the fitted WoE of NULL if the fit had one, else 0."""

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self.table, self.columns = table, list(columns)

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c in self.columns:
            if c not in df.columns:
                continue
            t = self.table.where(F.col("column_name") == c).select(
                F.col("value").alias(f"_v_{c}"), F.col("woe").alias(f"_w_{c}"))
            out = out.join(t, F.col(c).cast("string").eqNullSafe(F.col(f"_v_{c}")), "left")
            out = out.withColumn(c, F.coalesce(F.col(f"_w_{c}"), F.lit(0.0))).drop(f"_v_{c}", f"_w_{c}")
        return out.select(*df.columns)

    def save(self, path: str, overwrite: bool = False) -> None:
        write_table(self.table, f"{path}/table", overwrite)
        write_params(self.table.sparkSession, {"columns": self.columns}, f"{path}/params", overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WoeEncoderModel":
        p = read_params(spark, f"{path}/params")
        return cls(spark.read.parquet(f"{path}/table"), p["columns"])


# ---------------------------------------------------------------- information value

def iv_bins(df: DataFrame, feature: str, target: str = "FraudResult") -> DataFrame:
    """Per non-NULL value of ``feature``: counts, class shares, WoE ln((g/G + 1e-10)/(b/B + 1e-10))
    and IV term (g/G - b/B) * WoE. Without rows of a class, its shares, WoE and term are NULL."""
    return _iv_long(df, [feature], target).where(F.col("feature") == feature).drop("feature")


def _iv_long(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    long = df.select(target, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features
    ])).alias("_fv")).select("_fv.feature", "_fv.value", target).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(target) == 1).alias("bad"))
    counts = counts.withColumn("good", F.col("total") - F.col("bad"))
    totals = counts.groupBy("feature").agg(F.sum("good").alias("_G"), F.sum("bad").alias("_B"))
    j = counts.join(F.broadcast(totals), "feature")
    dg = F.when(F.col("_G") > 0, F.col("good") / F.col("_G"))
    db = F.when(F.col("_B") > 0, F.col("bad") / F.col("_B"))
    j = j.select("feature", "value", "total", "bad", "good", dg.alias("dist_good"), db.alias("dist_bad"))
    woe = F.log((F.col("dist_good") + F.lit(1e-10)) / (F.col("dist_bad") + F.lit(1e-10)))
    return j.withColumn("woe", woe).withColumn("iv_term", (F.col("dist_good") - F.col("dist_bad")) * F.col("woe"))


def information_value(df: DataFrame, features: Sequence[str], target: str = "FraudResult") -> DataFrame:
    """IV of each feature in one pass, ranked by IV descending (ties by name); an infinite
    term counts as 0 and a one-class target gives 0."""
    bins = _iv_long(df, features, target)
    term = F.when(F.col("iv_term").isNull() | F.isnan("iv_term") | (F.abs(F.col("iv_term")) == math.inf),
                  F.lit(0.0)).otherwise(F.col("iv_term"))
    ivs = bins.groupBy("feature").agg(F.sum(term).alias("iv"))
    names = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    out = names.join(ivs, "feature", "left").select("feature", F.coalesce("iv", F.lit(0.0)).alias("iv"))
    from pyspark.sql import Window

    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("iv"), F.asc("feature"))).cast("int"))


# ---------------------------------------------------------------- scaling

class StandardScaler:
    """Estimator of per-column mean and population standard deviation over non-missing values."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> "StandardScalerModel":
        aggs = []
        for c in self.columns:
            v = present(F.col(c).cast("double"))
            aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return StandardScalerModel({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in self.columns})


class StandardScalerModel:
    """(x - mean) / std, or x - mean when std is 0; missing values stay NULL; output DOUBLE."""

    def __init__(self, stats: dict[str, tuple]):
        self.stats = {c: tuple(v) for c, v in stats.items()}

    def expr(self, c: str) -> Column:
        mean, std = self.stats[c]
        x = present(F.col(c).cast("double"))
        if mean is None:
            return x
        centred = x - F.lit(float(mean))
        if std is None or std == 0 or (isinstance(std, float) and math.isnan(std)):
            return centred
        return centred / F.lit(float(std))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.expr(c) for c in self.stats if c in df.columns})

    def save(self, path: str, spark: SparkSession, overwrite: bool = False) -> None:
        write_params(spark, {"stats": {c: list(v) for c, v in self.stats.items()}}, path, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StandardScalerModel":
        return cls(read_params(spark, path)["stats"])


__all__ = [
    "AGGREGATE_COLUMNS", "DATE_PART_COLUMNS", "CustomerAggregates", "CustomerAggregatesModel", "DateParts",
    "DropColumns", "ModeImputer", "ModeImputerModel", "WoeEncoder", "WoeEncoderModel", "StandardScaler",
    "StandardScalerModel", "customer_aggregates", "column_modes", "woe_table", "iv_bins", "information_value",
]
