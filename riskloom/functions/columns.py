"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text time layout of transaction records: yyyy-MM-ddTHH:mm:ssZ, a UTC time.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def present(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """The value, with NaN turned into NULL so that both count as missing."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def is_missing(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def parse_utc_text(col: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as written into TIMESTAMP_NTZ, without any zone shift.

    Text that does not match the layout, or names an impossible date or time,
    gives NULL. Timestamp input is passed through as TIMESTAMP_NTZ.
    The layout has fixed widths, so one match per row is enough.
    """
    c = F.col(col) if isinstance(col, str) else col

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    return F.when(
        c.rlike(UTC_TEXT_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def event_time(df, col: str) -> Column:
    """The transaction time as TIMESTAMP_NTZ, whether stored as text or as a timestamp."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return parse_utc_text(col)
    return F.col(col).cast("timestamp_ntz")


def decimal_text(col: Column | str, dtype: T.DataType) -> Column:
    """A category value as text: numbers as plain decimal text, strings unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) for every non-missing value of the numeric ``columns``, as doubles."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, v double")
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), present(F.col(c).cast("double")).alias("v"))
            for c in columns
        ])).alias("_cv")
    ).select("_cv.column_name", "_cv.v")
    return stacked.where(F.col("v").isNotNull())
