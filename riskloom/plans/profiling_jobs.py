"""Profile of the transaction table of a data folder.

Each job reads ``transactions`` from ``data_dir`` and returns one result
table. ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``transactions``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling
from riskloom.plans.sqltext import NUMERIC, STRINGS, value_sql
from riskloom.schema import PROFILE_ID_COLUMNS, TRANSACTION_SCHEMA
from riskloom.sources.tables import read_transactions

_FIELDS = TRANSACTION_SCHEMA.fields


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, each column's type and numeric or categorical role."""
    return profiling.profile_overview(read_transactions(spark, data_dir))


PROFILE_OVERVIEW_SQL = (
    "SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, role, "
    "(SELECT count(*) FROM transactions) AS row_count, CAST(16 AS INTEGER) AS column_count FROM (VALUES "
    + ", ".join(
        f"('{f.name}', {i}, '{f.dataType.simpleString()}', '{'numeric' if f.name in NUMERIC else 'categorical'}')"
        for i, f in enumerate(_FIELDS, start=1)
    )
    + ") AS t(column_name, ordinal, data_type, role)"
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five transactions by start time (missing last), then transaction id."""
    return profiling.preview_rows(read_transactions(spark, data_dir), profiling.default_preview_order())


PREVIEW_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY TransactionStartTime ASC NULLS LAST, TransactionId ASC NULLS LAST) "
    "AS INTEGER) AS rank, * FROM transactions "
    "ORDER BY TransactionStartTime ASC NULLS LAST, TransactionId ASC NULLS LAST LIMIT 5"
)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of Amount and Value."""
    return profiling.numeric_summary(read_transactions(spark, data_dir), ["Amount", "Value"])


NUMERIC_SUMMARY_SQL = (
    "WITH v AS (SELECT 'Amount' AS column_name, " + value_sql("Amount") + " AS v FROM transactions "
    "UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions) "
    "SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    "quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    "FROM v GROUP BY column_name"
)


def categorical_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and five most frequent values of each non-identifier text column."""
    return profiling.categorical_top_values(read_transactions(spark, data_dir))


_TOP_COLUMNS = [c for c in STRINGS if c not in PROFILE_ID_COLUMNS]
CATEGORICAL_TOP_VALUES_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM transactions" for c in _TOP_COLUMNS)
    + "), counts AS (SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL "
    "GROUP BY column_name, value), ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name "
    "ORDER BY count DESC, value ASC) AS rank, count(*) OVER (PARTITION BY column_name) AS distinct_count "
    "FROM counts) SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count, distinct_count "
    "FROM ranked WHERE rank <= 5"
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share per column (NaN in Amount counts as missing)."""
    return profiling.missing_values(read_transactions(spark, data_dir))


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c == "Amount" else f"{c} IS NULL"


MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count_if({_missing_sql(f.name)}) AS missing_count, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if({_missing_sql(f.name)}) / count(*) END AS missing_pct "
    f"FROM transactions"
    for f in _FIELDS
)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in all 16 columns."""
    return profiling.duplicate_rows(read_transactions(spark, data_dir))


DUPLICATE_ROWS_SQL = (
    "SELECT (SELECT count(*) FROM transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) "
    "AS duplicate_rows"
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier TransactionId, and an earlier CustomerId."""
    return profiling.duplicate_keys(read_transactions(spark, data_dir), ["TransactionId", "CustomerId"])


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS key_column, count(*) - count(DISTINCT {k}) - "
    f"(CASE WHEN count(*) > count({k}) THEN 1 ELSE 0 END) AS duplicate_count FROM transactions"
    for k in ["TransactionId", "CustomerId"]
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-missing values per column, ranked from fewest."""
    return profiling.distinct_counts(read_transactions(spark, data_dir))


DISTINCT_COUNTS_SQL = (
    "WITH d AS (" + " UNION ALL ".join(
        f"SELECT '{f.name}' AS column_name, count(DISTINCT {value_sql(f.name) if f.name == 'Amount' else f.name}) "
        f"AS distinct_count FROM transactions" for f in _FIELDS)
    + ") SELECT column_name, distinct_count, CAST(row_number() OVER (ORDER BY distinct_count, column_name) "
    "AS INTEGER) AS rank FROM d"
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct non-missing values per column (1% relative std)."""
    return profiling.approx_distinct_counts(read_transactions(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile as one long table."""
    return profiling.profile_report(read_transactions(spark, data_dir))
