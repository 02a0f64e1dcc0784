"""Storing fitted state on shared storage through Spark's own writers.

Fitted stages keep small scalars (means, modes) as one-row JSON tables and
larger state (customer statistics, WoE tables) as Parquet, so a saved stage
can be loaded by any process that can reach the folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_params(spark: SparkSession, params: dict, path: str, overwrite: bool = False) -> None:
    """Write a JSON-serialisable dict as a one-row table."""
    frame = spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string")
    frame.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def read_params(spark: SparkSession, path: str) -> dict:
    row = spark.read.parquet(path).first()
    if row is None:
        raise FileNotFoundError(f"no saved parameters at {path}")
    return json.loads(row["params"])


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
