"""Building blocks for the reference SQL (DuckDB dialect) that tests compare jobs with."""

from __future__ import annotations

from riskloom.schema import TRANSACTION_SCHEMA, numeric_columns

NUMERIC = numeric_columns(TRANSACTION_SCHEMA)
STRINGS = [f.name for f in TRANSACTION_SCHEMA.fields if f.dataType.simpleString() == "string"]


def value_sql(col: str) -> str:
    """A numeric transaction column as DOUBLE with NaN read as NULL."""
    if col == "Amount":
        return "CASE WHEN isnan(Amount) THEN NULL ELSE Amount END"
    return f"CAST({col} AS DOUBLE)"


def numeric_long_sql(columns: list[str], table: str = "transactions") -> str:
    """(column_name, v) rows of the non-missing values of ``columns``."""
    parts = [f"SELECT '{c}' AS column_name, {value_sql(c)} AS v FROM {table}" for c in columns]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE v IS NOT NULL"


def names_sql(columns: list[str]) -> str:
    return "SELECT * FROM (VALUES " + ", ".join(f"('{c}')" for c in columns) + ") AS t(column_name)"


def fences_sql(col: str, table: str) -> str:
    """One row with the 1.5 x IQR fences of ``col`` over ``table``."""
    v = value_sql(col)
    return (
        f"SELECT quantile_cont({v}, 0.25) - 1.5 * (quantile_cont({v}, 0.75) - quantile_cont({v}, 0.25)) AS lf, "
        f"quantile_cont({v}, 0.75) + 1.5 * (quantile_cont({v}, 0.75) - quantile_cont({v}, 0.25)) AS uf FROM {table}"
    )


def outside_sql(col: str, fences: str) -> str:
    v = value_sql(col)
    return f"coalesce({v} < {fences}.lf OR {v} > {fences}.uf, false)"
