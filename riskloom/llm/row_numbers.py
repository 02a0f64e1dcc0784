"""Number the rows of a table in a given order, without one task that sorts them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import stored


def numbered(df: DataFrame, order: Sequence[Column], name: str = "row") -> DataFrame:
    """Add ``name``, a row's place from 0 in the given order.

    Ranges of the order are sorted side by side; the sizes of the ranges, one small
    number each, tell where each range starts. Rows that are equal in ``order`` get
    neighbouring numbers, either one first.
    """
    ranges = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()), "ranges")
    # The id of a row holds its partition from bit 33 upwards and its place there below.
    of = F.shiftright(name, 33)
    sizes = ranges.groupBy(of.alias("_range")).agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_range", before.alias("_start"))
    row = F.col("_start") + F.col(name).bitwiseAND((1 << 33) - 1)
    return ranges.withColumn("_range", of).join(F.broadcast(starts), "_range").withColumn(name, row).drop("_range", "_start")
