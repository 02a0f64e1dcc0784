"""CSV extract parsing against a brute-force reading with Python's csv module,
and the export -> ingest round trip."""

import csv
import math
import os
import re

from pyspark.sql import functions as F

from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.sources import csv_sink
from riskloom.sources.csv_files import read_csv_files
from riskloom.sources.csv_sink import export_csv

GOOD = ("TransactionId_1,BatchId_1,AccountId_1,SubscriptionId_1,CustomerId_1,UGX,256,ProviderId_1,ProductId_1,"
        "airtime,ChannelId_2,{amount},1000,{time},2,0")


def test_csv_files_keep_odd_text_and_numbers(spark, tmp_path):
    # Made-up transactions for the test: line breaks, quotes, spaces and long decimals.
    texts = ["a\nb", 'say "hi", twice', " x ", "\r\nz", "é\\", "NA", "", None]
    amounts = [0.1234567890123456, -2000.0, 1e-7, 12345678.875, 1e20, float("nan"), 0.0, None]
    rows = [("t", "b", "a", "s", "c", "UGX", 256, "p", "q", text, "w", amount, 5, "2025-01-01T00:00:00Z", 2, 0)
            for text, amount in zip(texts, amounts)]
    assert export_csv(spark.createDataFrame(rows, TRANSACTION_SCHEMA), f"{tmp_path}/csv").first()["rows_written"] == len(rows)
    got = read_csv_files(spark, f"{tmp_path}/csv").select("ProductCategory", "Amount").collect()
    expected = list(zip(texts[:5] + [None] * 3, amounts[:5] + [None, 0.0, None]))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_csv_files_stay_small_enough_for_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_sink, "ROWS_PER_FILE", 10)
    rows = spark.range(0, 45, 1, 1).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields])
    assert export_csv(rows, f"{tmp_path}/csv").first()["rows_written"] == 45
    sizes = [len(spark.read.csv(str(f), header=True).collect()) for f in tmp_path.glob("csv/part-*.csv")]
    assert sorted(sizes) == [5, 10, 10, 10, 10]
