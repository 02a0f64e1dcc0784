"""Deal rows into shards in a shuffled order that can be worked out for any row, and back.

A Feistel network permutes the row numbers 0 to N - 1. Each round adds to one
half of a number a hash of the other half, so it can be undone. The halves are
digits to the bases ``a`` and ``b``, with ``a * b`` a little over N. A number that
leaves the range is sent through again until it is back in it (cycle walking), so
the result is a permutation of exactly N numbers.

The new number gives shard (remainder) and slot (quotient). Shards thus differ by one
row at most, and nothing has to be stored to find a row: its number is enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.row_numbers import numbered
from riskloom.llm.storage import carried, stored

ROUNDS = 8
#: A walk leaves the range again with a probability under 1 / sqrt(N), so one of this length never happens for large N.
LONGEST_WALK = 64


def _bases(n: int) -> tuple[int, int]:
    a = max(1, math.isqrt(max(n, 1)))
    return a, -(-max(n, 1) // a)


def _div(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by))


def _pass(number: Column, n: int, seed: int, back: bool) -> Column:
    """Send a number once through all rounds, or back through them."""
    a, b = _bases(n)

    def half_round(halves: Column, i: Column) -> Column:
        x, y = halves["x"], halves["y"]
        step = lambda half, base: F.pmod(F.xxhash64(half, i, F.lit(seed)), F.lit(base))
        sign = -1 if back else 1
        new_x, new_y = F.pmod(x + sign * step(y, a), F.lit(a)), F.pmod(y + sign * step(x, b), F.lit(b))
        even = i % 2 == 0
        return F.struct(F.when(even, new_x).otherwise(x).alias("x"), F.when(even, y).otherwise(new_y).alias("y"))

    start = F.struct(F.pmod(number, F.lit(a)).cast("long").alias("x"), _div(number, a).alias("y"))
    steps = F.array(*[F.lit(i) for i in (reversed(range(ROUNDS)) if back else range(ROUNDS))])
    return F.aggregate(steps, start, half_round, lambda halves: halves["y"] * a + halves["x"])


def _permuted(number: Column, n: int, seed: int, back: bool) -> Column:
    a, b = _bases(n)
    first = _pass(number.cast("long"), n, seed, back)
    if a * b == n:
        return first
    again = F.sequence(F.lit(1), F.lit(min(a * b - n, LONGEST_WALK)))
    walked = F.aggregate(again, first, lambda x, _: F.when(x < n, x).otherwise(_pass(x, n, seed, back)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("a number did not return to the range; use another seed")).cast("long"))


def shuffled(row: Column, n: int, seed: int = 42) -> Column:
    """The place of row number ``row`` of ``n`` in the shuffled order."""
    return _permuted(row, n, seed, back=False)


def unshuffled(place: Column, n: int, seed: int = 42) -> Column:
    """The number of the row that ``shuffled`` puts at ``place``."""
    return _permuted(place, n, seed, back=True)


def shard_and_slot(row: Column, n: int, n_shards: int, seed: int = 42) -> Column:
    """A struct of a row's shard and its slot there, from the row's number alone."""
    return F.transform(F.array(shuffled(row, n, seed)), lambda p: F.struct(F.pmod(p, F.lit(n_shards)).cast("int").alias("shard"), _div(p, n_shards).alias("slot")))[0]


def row_at(shard: Column, slot: Column, n: int, n_shards: int, seed: int = 42) -> Column:
    """The number of the row in a slot of a shard: what a reader needs to fetch a sample without an index."""
    return unshuffled(slot * n_shards + shard, n, seed)


def deal_rows(docs: DataFrame, n_shards: int, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Give every row its number by id, its shard and its slot.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one for its end),
    ``text_crc32``, ``row``, ``shard``, ``slot`` and ``carried``, a struct of the ``carry``
    columns. Rows are numbered by id, then text; null ids come first and a null text
    counts as empty. Equal rows get places of their own. The deal depends on the rows'
    ids and texts, not on files or partitions.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), carried(carry))
    rows = numbered(stored(rows, "rows"), [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    place = shard_and_slot(F.col("row"), rows.count(), n_shards, seed)
    return rows.withColumn("_place", place).select("doc_id", "size", "text_crc32", "row", "_place.*", "carried")


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write a folder for each shard (``shard=0``, ...), its rows in files by ascending slot."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
