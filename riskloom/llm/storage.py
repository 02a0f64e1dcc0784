"""Intermediate tables of the training-data operators."""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shared_folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, in the folder all executors share."""
    return f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither repeat its work nor depend on one executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(columns: Sequence[str]) -> Column:
    """Columns to pass through an operator, as one struct so that no name can clash; null if there are none."""
    return (F.struct(*columns) if columns else F.lit(None).cast("string")).alias("carried")
