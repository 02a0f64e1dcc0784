"""Reading header-first CSV files into the typed transaction schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The transactions in a folder of CSV files, one row per record.

    Quoted fields may hold commas, line breaks and doubled quotes. Empty fields
    and the text ``NA`` are missing; all other text is kept as it is. A file whose
    header names other columns, or a number that does not parse, is an error. A
    file is read by one task because of the line breaks in fields, so large data
    should come in many files.
    """
    text = (spark.read.schema(", ".join(f"`{c}` string" for c in TRANSACTION_COLUMNS))
            .option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST").csv(path))
    return text.select(*[
        F.when(~F.col(f.name).isin("", "NA"), F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in TRANSACTION_SCHEMA.fields
    ])
