"""Writing transactions as header-first CSV text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows of a file at most. A file is read by one task, since quoted fields may hold line breaks.
ROWS_PER_FILE = 250_000


def _plain_number(c: Column, dtype: T.DataType) -> Column:
    """Numbers as plain decimal text (never exponent notation); NaN and NULL as missing."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.when(~F.isnan(c), c)
        as_decimal = F.regexp_replace(
            F.regexp_replace(v.cast("decimal(38,20)").cast("string"), r"0+$", ""), r"\.$", ".0")
        return F.when(v % 1 == 0, F.format_string("%.1f", v)).otherwise(as_decimal)
    if isinstance(dtype, T.NumericType):
        return c.cast("string")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return c.cast("string")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with a header line into ``path``, replacing what the folder held.

    Fields with a comma, quote or line break are quoted and inner quotes
    doubled; text keeps its leading and trailing spaces; missing values are
    empty fields. Returns one row with ``rows_written``, counted from the
    written files.
    """
    text = df.select(*[_plain_number(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    (text.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "").option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .csv(path))
    schema = ", ".join(f"`{c}` string" for c in df.columns)
    written = (df.sparkSession.read.schema(schema).option("header", True).option("multiLine", True)
               .option("quote", '"').option("escape", '"').csv(path))
    return written.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
