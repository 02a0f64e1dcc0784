"""Customer aggregates that stay current while extract lines arrive.

The state of a customer is three numbers: how many amounts were seen, their sum, and the
sum of their squared distances from their mean. States of separate rows add up in any order. The old
transactions are read once, for the starting state. After that each delivery adds one small
state per customer in it.

A delivery that was interrupted is taken in again with the same number. Each attempt is marked,
and readers use the last attempt at each delivery, so nothing is lost or counted twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import present
from riskloom.sources.csv_extract import parse_lines, quarantined, valid_rows
from riskloom.streaming.score_stream import stream_source

LINE_SCHEMA = "file_name string, line_no bigint, line string"
STATE_SCHEMA = "CustomerId string, n bigint, total double, squares double, delivery bigint, attempt bigint"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string, delivery bigint, attempt bigint"
STARTING_STATE = -1  # the delivery number of the old transactions


def customer_states(transactions: DataFrame) -> DataFrame:
    """One state per non-null customer; missing amounts do not count."""
    amount = present(F.col("Amount").cast("double"))
    return transactions.where("CustomerId is not null").groupBy("CustomerId").agg(
        F.count(amount).alias("n"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias("squares"))


def _append(rows: DataFrame, delivery: int, attempt: int, path: str) -> None:
    rows.withColumns({"delivery": F.lit(delivery).cast("bigint"), "attempt": F.lit(attempt).cast("bigint")}).write.mode("append").parquet(path)


def begin(transactions: DataFrame, folder: str) -> None:
    """Write the starting state. Call it once, before the first delivery; after an interruption it can be called again."""
    _append(customer_states(transactions), STARTING_STATE, time.time_ns(), f"{folder}/states")


def take_in(lines: DataFrame, delivery: int, folder: str) -> None:
    """Add the valid lines of a delivery to the state of their customers, and the others to the quarantine."""
    attempt = time.time_ns()
    parsed = parse_lines(lines).persist()
    try:
        _append(customer_states(valid_rows(parsed)), delivery, attempt, f"{folder}/states")
        _append(quarantined(parsed), delivery, attempt, f"{folder}/quarantine")
    finally:
        parsed.unpersist()


def start_updating(spark: SparkSession, source: str, folder: str, available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start to take in lines from ``source``, going on where an earlier query on ``folder`` stopped."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(stream_source(spark, source)).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(lambda lines, delivery: take_in(lines, delivery, folder)).start()


def _last_attempts(rows: DataFrame) -> DataFrame:
    last = rows.groupBy("delivery").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(last), ["delivery", "attempt"], "left_semi").drop("delivery", "attempt")


def current_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: sum, mean, count and sample standard deviation of all amounts so far; undefined results are 0."""
    states = _last_attempts(spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/states"))
    of_customer = Window.partitionBy("CustomerId")  # one row per delivery that the customer was in
    mean = F.coalesce(F.try_divide(F.sum("total").over(of_customer), F.sum("n").over(of_customer)), F.lit(0.0))
    between = F.coalesce(F.col("n") * F.pow(F.try_divide("total", "n") - F.col("mean"), 2), F.lit(0.0))
    total = states.withColumn("mean", mean).groupBy("CustomerId").agg(
        F.sum("total").alias("Total_Transaction_Amount"), F.first("mean").alias("Average_Transaction_Amount"),
        F.sum("n").alias("Transaction_Count"), F.sum(F.col("squares") + between).alias("squares"))
    deviation = F.when(F.col("Transaction_Count") > 1, F.sqrt(F.col("squares") / (F.col("Transaction_Count") - 1))).otherwise(F.lit(0.0))
    return total.withColumn("Std_Dev_Transaction_Amount", deviation).drop("squares")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that did not parse, with file, line number, text and reason."""
    return _last_attempts(spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine"))
