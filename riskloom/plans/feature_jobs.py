"""Feature jobs over a data folder: the individual stages and the fitted chain.

``*_SQL`` constants state the same results in DuckDB SQL over a view named
``transactions``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import event_time
from riskloom.operators import features as fe
from riskloom.operators.feature_stages import IMPUTED_COLUMNS, FeatureStages
from riskloom.plans.eda_jobs import CLEAN_TRANSACTIONS_SQL, cleaned_transactions
from riskloom.plans.extract_jobs import ingest_transaction_extract
from riskloom.plans.sqltext import value_sql
from riskloom.schema import (
    AGGREGATE_COLUMNS,
    DATE_PART_COLUMNS,
    FEATURE_COLUMNS,
    IV_COLUMNS,
    TRANSACTION_COLUMNS,
    WOE_COLUMNS,
)
from riskloom.session import Workspace
from riskloom.sources.tables import read_transactions

# Rows before this time form the fitting sample of the fit-then-apply jobs.
FIT_CUTOFF = "2025-04-01 00:00:00"
SCALED_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy"]
TS_SQL = "try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ')"


def _fit_rows(df: DataFrame) -> DataFrame:
    return df.where(event_time(df, "TransactionStartTime") < F.lit(FIT_CUTOFF).cast("timestamp_ntz"))


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total, mean, count and sample std of the non-missing amounts."""
    return fe.customer_aggregates(read_transactions(spark, data_dir))


def _agg_sql(source: str) -> str:
    a = value_sql("Amount")
    return (
        f"SELECT CustomerId, coalesce(sum(a), 0.0) AS Total_Transaction_Amount, "
        f"coalesce(avg(a), 0.0) AS Average_Transaction_Amount, count(a) AS Transaction_Count, "
        f"coalesce(stddev_samp(a), 0.0) AS Std_Dev_Transaction_Amount "
        f"FROM (SELECT CustomerId, {a} AS a FROM {source} WHERE CustomerId IS NOT NULL) GROUP BY CustomerId"
    )


CUSTOMER_AGGREGATES_SQL = _agg_sql("transactions")


def debit_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: money spent and received and total value, with their scaled logarithms."""
    return fe.debit_credit_features(read_transactions(spark, data_dir))


def _debit_credit_sql() -> str:
    a, names = value_sql("Amount"), ["Debit_Total", "Credit_Total", "Value_Total"]
    scaled = ", ".join(
        f"(ln(1 + {c}) - (SELECT median(ln(1 + {c})) FROM t)) / (SELECT coalesce(nullif(quantile_cont(ln(1 + {c}), 0.75) "
        f"- quantile_cont(ln(1 + {c}), 0.25), 0), 1) FROM t) AS {c}_Scaled" for c in names)
    return (
        f"WITH t AS (SELECT CustomerId, coalesce(sum(a) FILTER (a > 0), 0.0) AS Debit_Total, "
        f"coalesce(-sum(a) FILTER (a < 0), 0.0) AS Credit_Total, coalesce(sum(abs(v)), 0.0) AS Value_Total "
        f"FROM (SELECT CustomerId, {a} AS a, CAST(Value AS DOUBLE) AS v FROM transactions WHERE CustomerId IS NOT NULL) "
        f"GROUP BY CustomerId) SELECT *, {scaled} FROM t"
    )


DEBIT_CREDIT_FEATURES_SQL = _debit_credit_sql()


def attach_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer aggregates fitted on rows before April, attached to every row (0 when unseen)."""
    ws = Workspace.of(spark, data_dir)
    txn = read_transactions(spark, data_dir)
    path = ws.path("fitted/attach_aggregates")

    def fit():
        fe.CustomerAggregates().fit(_fit_rows(txn)).save(path)
        return path

    model = fe.CustomerAggregatesModel.load(spark, ws.once("fit_attach_aggregates", fit))
    return model.transform(txn.select("TransactionId", "CustomerId")).select(
        "TransactionId", "CustomerId", *AGGREGATE_COLUMNS)


ATTACH_AGGREGATES_SQL = f"""
WITH s AS ({_agg_sql(f"(SELECT * FROM transactions WHERE {TS_SQL} < TIMESTAMP '{FIT_CUTOFF}')")})
SELECT t.TransactionId, t.CustomerId, coalesce(s.Total_Transaction_Amount, 0.0) AS Total_Transaction_Amount,
       coalesce(s.Average_Transaction_Amount, 0.0) AS Average_Transaction_Amount,
       coalesce(s.Transaction_Count, 0) AS Transaction_Count,
       coalesce(s.Std_Dev_Transaction_Amount, 0.0) AS Std_Dev_Transaction_Amount
FROM transactions t LEFT JOIN s ON t.CustomerId = s.CustomerId
"""


def datetime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month and year of each transaction's time, read as written."""
    txn = read_transactions(spark, data_dir).select("TransactionId", "TransactionStartTime")
    return fe.DateParts().transform(txn).select(
        "TransactionId", *[F.col(c).cast("int").alias(c) for c in DATE_PART_COLUMNS])


DATETIME_PARTS_SQL = (
    f"SELECT TransactionId, CAST(hour(ts) AS INTEGER) AS Transaction_Hour, CAST(day(ts) AS INTEGER) AS Transaction_Day, "
    f"CAST(month(ts) AS INTEGER) AS Transaction_Month, CAST(year(ts) AS INTEGER) AS Transaction_Year "
    f"FROM (SELECT TransactionId, {TS_SQL} AS ts FROM transactions)"
)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing value replaced by its column's most frequent value (kept for later batches)."""
    ws = Workspace.of(spark, data_dir)
    txn = read_transactions(spark, data_dir)
    path = ws.path("fitted/impute_mode")

    def fit():
        fe.ModeImputer(TRANSACTION_COLUMNS).fit(txn).save(path, spark)
        return path

    return fe.ModeImputerModel.load(spark, ws.once("fit_impute_mode", fit)).transform(txn)


def _mode_sql(col: str, source: str) -> str:
    v = value_sql(col) if col == "Amount" else col
    return (f"(SELECT v FROM (SELECT {v} AS v, count(*) AS n FROM {source} WHERE {v} IS NOT NULL GROUP BY v) "
            f"ORDER BY n DESC, v ASC LIMIT 1)")


def _fill_sql(col: str, mode: str) -> str:
    if col == "Amount":
        return f"CASE WHEN Amount IS NULL OR isnan(Amount) THEN {mode} ELSE Amount END AS Amount"
    return f"coalesce({col}, {mode}) AS {col}"


IMPUTE_MODE_SQL = (
    "SELECT " + ", ".join(_fill_sql(c, f"m.m_{c}") for c in TRANSACTION_COLUMNS)
    + " FROM transactions, (SELECT " + ", ".join(f"{_mode_sql(c, 'transactions')} AS m_{c}" for c in TRANSACTION_COLUMNS)
    + ") m"
)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed weight of evidence against FraudResult of every value of the five categorical columns."""
    return fe.woe_table(read_transactions(spark, data_dir), WOE_COLUMNS)


def _woe_sql(source: str, columns=WOE_COLUMNS) -> str:
    long = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, FraudResult FROM {source}" for c in columns)
    return (
        f"SELECT column_name, value, rows, bad, rows - bad AS good, CASE WHEN rows = 1 THEN 0.0 ELSE "
        f"ln(((bad + 1) / (tot.B + 2.0)) / ((rows - bad + 1) / (tot.G + 2.0))) END AS woe "
        f"FROM (SELECT column_name, value, count(*) AS rows, count_if(FraudResult = 1) AS bad FROM ({long}) "
        f"GROUP BY column_name, value), (SELECT count_if(FraudResult = 1) AS B, count_if(FraudResult = 0) AS G "
        f"FROM {source}) tot"
    )


WOE_TABLE_SQL = _woe_sql("transactions")


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categorical columns replaced by WoE fitted on rows before April (0 when unseen)."""
    ws = Workspace.of(spark, data_dir)
    txn = read_transactions(spark, data_dir)
    path = ws.path("fitted/woe_encode")

    def fit():
        fe.WoeEncoder(WOE_COLUMNS).fit(_fit_rows(txn)).save(path)
        return path

    model = fe.WoeEncoderModel.load(spark, ws.once("fit_woe_encode", fit))
    return model.transform(txn.select("TransactionId", *WOE_COLUMNS))


WOE_ENCODE_SQL = (
    f"WITH w AS ({_woe_sql(f'(SELECT * FROM transactions WHERE {TS_SQL} < TIMESTAMP {chr(39)}{FIT_CUTOFF}{chr(39)})')}) "
    "SELECT t.TransactionId, " + ", ".join(f"coalesce(w{i}.woe, 0.0) AS {c}" for i, c in enumerate(WOE_COLUMNS))
    + " FROM transactions t " + " ".join(
        f"LEFT JOIN w w{i} ON w{i}.column_name = '{c}' AND w{i}.value IS NOT DISTINCT FROM CAST(t.{c} AS VARCHAR)"
        for i, c in enumerate(WOE_COLUMNS))
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """CountryCode, Amount, Value and PricingStrategy as z-scores with population std (kept for later batches)."""
    ws = Workspace.of(spark, data_dir)
    txn = read_transactions(spark, data_dir)
    path = ws.path("fitted/standard_scale")

    def fit():
        fe.StandardScaler(SCALED_COLUMNS).fit(txn).save(path, spark)
        return path

    model = fe.StandardScalerModel.load(spark, ws.once("fit_standard_scale", fit))
    return model.transform(txn.select("TransactionId", *SCALED_COLUMNS))


def _scale_sql(col: str, stats: str) -> str:
    v = value_sql(col)
    return (f"CASE WHEN {stats}.s_{col} = 0 THEN {v} - {stats}.m_{col} "
            f"ELSE ({v} - {stats}.m_{col}) / {stats}.s_{col} END AS {col}")


STANDARD_SCALE_SQL = (
    "SELECT TransactionId, " + ", ".join(_scale_sql(c, "st") for c in SCALED_COLUMNS)
    + " FROM transactions, (SELECT " + ", ".join(
        f"avg({value_sql(c)}) AS m_{c}, stddev_pop({value_sql(c)}) AS s_{c}" for c in SCALED_COLUMNS)
    + " FROM transactions) st"
)


def iv_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and non-fraud counts, shares, WoE and IV term per product category."""
    return fe.iv_bins(read_transactions(spark, data_dir), "ProductCategory")


def _iv_sql(feature_cols, source="transactions") -> str:
    long = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, FraudResult FROM {source} WHERE {c} IS NOT NULL"
        for c in feature_cols)
    return f"""
WITH c AS (SELECT feature, value, count(*) AS total, count_if(FraudResult = 1) AS bad,
                  count(*) - count_if(FraudResult = 1) AS good FROM ({long}) GROUP BY feature, value),
t AS (SELECT feature, sum(good) AS G, sum(bad) AS B FROM c GROUP BY feature),
d AS (SELECT c.*, CASE WHEN t.G > 0 THEN good / t.G END AS dist_good,
             CASE WHEN t.B > 0 THEN bad / t.B END AS dist_bad FROM c JOIN t ON c.feature = t.feature),
w AS (SELECT *, ln((dist_good + 1e-10) / (dist_bad + 1e-10)) AS woe FROM d)
SELECT *, (dist_good - dist_bad) * woe AS iv_term FROM w"""


IV_BINS_SQL = (f"SELECT value, total, bad, good, dist_good, dist_bad, woe, iv_term FROM ({_iv_sql(['ProductCategory'])})")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value for FraudResult of the seven categorical columns, ranked."""
    return fe.information_value(read_transactions(spark, data_dir), IV_COLUMNS)


INFORMATION_VALUE_SQL = (
    "WITH f AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}')" for c in IV_COLUMNS) + ") AS f(feature)), "
    f"b AS ({_iv_sql(IV_COLUMNS)}), "
    "s AS (SELECT feature, sum(coalesce(iv_term, 0.0)) AS iv FROM b GROUP BY feature), "
    "r AS (SELECT f.feature, coalesce(s.iv, 0.0) AS iv FROM f LEFT JOIN s ON f.feature = s.feature) "
    "SELECT feature, iv, CAST(row_number() OVER (ORDER BY iv DESC, feature ASC) AS INTEGER) AS rank FROM r"
)


# ---------------------------------------------------------------- the fitted chain

def built_features(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Fit the feature stages on the cleaned rows once per run; write the stages and the feature
    table (with the source rows' order columns); return (stages path, features path)."""
    ws = Workspace.of(spark, data_dir)

    def build():
        cpath, _ = cleaned_transactions(spark, data_dir)
        cleaned = spark.read.parquet(cpath)
        spath, fpath = ws.path("feature_stages"), ws.path("features")
        stages = FeatureStages.fit(cleaned, target="FraudResult", save_to=spath)
        with_order = cleaned.withColumn("_order_time", F.col("TransactionStartTime")).withColumn(
            "_order_id", F.col("TransactionId"))
        stages.transform(with_order, keep=["_order_time", "_order_id"]).write.mode("overwrite").parquet(fpath)
        return spath, fpath

    return ws.once("build_features", build)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature stages on the cleaned transactions against FraudResult; one row of
    CustomerId and 15 features per cleaned transaction."""
    _, fpath = built_features(spark, data_dir)
    return spark.read.parquet(fpath).select("CustomerId", *FEATURE_COLUMNS)


def feature_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved feature stages applied, without refitting, to the valid extract rows."""
    spath, _ = built_features(spark, data_dir)
    stages = FeatureStages.load(spark, spath)
    new = ingest_transaction_extract(spark, data_dir)
    out = stages.transform(new, keep=["file_name", "line_no"])
    return out.select("file_name", "line_no", "CustomerId", *FEATURE_COLUMNS)


def _build_features_sql() -> str:
    ts = TS_SQL.replace("TransactionStartTime", "c.TransactionStartTime")
    parts = ", ".join(
        f"CAST({f}({ts}) AS INTEGER) AS {n}" for f, n in zip(["hour", "day", "month", "year"], DATE_PART_COLUMNS))
    base_cols = ["CustomerId", *WOE_COLUMNS, "Value"]
    x = (
        "SELECT " + ", ".join(f"c.{col}" for col in base_cols)
        + f", {value_sql('Amount').replace('Amount', 'c.Amount')} AS Amount, c.FraudResult, "
        + ", ".join(f"coalesce(a.{col}, 0) AS {col}" for col in AGGREGATE_COLUMNS) + f", {parts} "
        + "FROM clean c LEFT JOIN agg a ON c.CustomerId = a.CustomerId"
    )
    modes = ", ".join(f"{_mode_sql(c, 'x')} AS m_{c}" for c in IMPUTED_COLUMNS)
    xi = ("SELECT " + ", ".join(f"coalesce(x.{c}, m.m_{c}) AS {c}" for c in IMPUTED_COLUMNS)
          + ", x.FraudResult, " + ", ".join(f"x.{c}" for c in AGGREGATE_COLUMNS) + f" FROM x, (SELECT {modes}) m")
    xw = ("SELECT xi.CustomerId, " + ", ".join(
        f"coalesce(w{i}.woe, 0.0) AS {c}" for i, c in enumerate(WOE_COLUMNS))
        + ", " + ", ".join(f"CAST(xi.{c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS if c not in WOE_COLUMNS)
        + " FROM xi " + " ".join(
            f"LEFT JOIN w w{i} ON w{i}.column_name = '{c}' AND w{i}.value IS NOT DISTINCT FROM CAST(xi.{c} AS VARCHAR)"
            for i, c in enumerate(WOE_COLUMNS)))
    st = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURE_COLUMNS)
    final = ", ".join(
        f"CASE WHEN st.s_{c} = 0 THEN {c} - st.m_{c} ELSE ({c} - st.m_{c}) / st.s_{c} END AS {c}"
        for c in FEATURE_COLUMNS)
    return (
        f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL}), agg AS ({_agg_sql('clean')}), x AS ({x}), xi AS ({xi}), "
        f"w AS ({_woe_sql('xi')}), xw AS ({xw}), st AS (SELECT {st} FROM xw) "
        f"SELECT CustomerId, {final} FROM xw, st"
    )


BUILD_FEATURES_SQL = _build_features_sql()
