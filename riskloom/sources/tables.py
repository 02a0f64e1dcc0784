"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from riskloom.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, in a session that runs with the settings the jobs are designed for."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction table with the typed 16-column schema.

    Columns are cast to the declared types, so a file that stores a column with
    a wider or narrower type still yields the same schema. Nothing else is
    changed: NaN amounts, repeats and unnormalised text stay as stored.
    """
    raw = read_table(spark, data_dir, "transactions")
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields]
    )


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").select(
        F.col("request_id").cast("bigint"),
        F.col("sent_at").cast("timestamp_ntz"),
        F.col("received_at").cast("timestamp_ntz"),
        F.col("body").cast("string"),
    )


def read_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("bigint"), F.col("line").cast("string")
    )


__all__ = ["TRANSACTION_COLUMNS", "read_table", "read_transactions", "read_score_requests", "read_transaction_lines"]
