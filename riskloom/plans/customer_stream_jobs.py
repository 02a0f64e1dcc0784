"""Customer aggregates kept current by a stream of extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import Workspace
from riskloom.sources.tables import read_transactions, table_path
from riskloom.streaming import customer_state


def stream_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's aggregates over the old transactions and all extract lines, which are read as a stream."""
    ws = Workspace.of(spark, data_dir)

    def build():
        folder = ws.path("customer_states")
        customer_state.begin(read_transactions(spark, data_dir), folder)
        customer_state.start_updating(spark, table_path(data_dir, "transaction_lines"), folder).awaitTermination()
        return folder

    return customer_state.current_aggregates(spark, ws.once("stream_customer_aggregates", build))
