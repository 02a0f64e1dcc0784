"""Pack documents into training sequences of a fixed number of tokens, with as few sequences as possible.

Only the number of pieces of each length decides how they fit together, so the
plan is made from that table, which has one row per possible length, and each
piece then takes a place that the plan keeps for its length.

Best-two-fit: fill a sequence greedily, the longest piece that fits first. Then
replace its smallest piece by two unpacked pieces that fill the grown gap more
tightly, as long as there are such pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import stored

SLICES = 64
SLICE_ROWS = 5_000_000


def cut_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Cut documents of more than ``capacity`` tokens into pieces of that many; the first piece takes the rest.

    ``tokens`` has ``doc_id`` and ``ids`` (4 bytes a token). Returns ``doc_id``,
    ``piece`` (from 0), ``start``, ``length`` and the piece's ``ids``. Documents
    without tokens have no piece.
    """
    n = F.expr("octet_length(ids) div 4")
    cut = tokens.select("doc_id", "ids", n.alias("n")).where("n > 0").withColumn("first", F.expr(f"n - (n - 1) div {capacity} * {capacity}"))
    starts = F.expr(f"transform(sequence(0L, (n - 1) div {capacity}), k -> if(k = 0, 0L, first + (k - 1) * {capacity}))")
    cut = cut.select("doc_id", "ids", "first", F.posexplode(starts).alias("piece", "start"))
    cut = cut.withColumn("length", F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(capacity)))
    ids = F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))")
    return cut.select("doc_id", "piece", "start", "length", ids.alias("ids"))


def plan_sequences(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """How many sequences hold which lengths: (number of sequences, pieces of each length).

    ``counts[n]`` is the number of pieces of n tokens; the last entry is for full
    sequences. Sequences of equal content are planned together, so the work
    depends on the capacity and not on the number of pieces.
    """
    capacity, left = len(counts) - 1, counts.copy()
    left[0] = 0
    plan = []
    while left.any():
        free, held = left.copy(), Counter()
        gap = capacity
        while gap and (fits := np.flatnonzero(free[: gap + 1])).size:
            n = int(fits[-1])
            k = min(int(free[n]), gap // n)
            held[n] += k
            free[n] -= k
            gap -= k * n
        while gap and len(held) and (pair := _tighter_pair(free, min(held), gap)):
            smallest = min(held)
            held.subtract([smallest])
            held.update(pair)
            held = +held
            gap += smallest - sum(pair)
            free[smallest] += 1
            np.subtract.at(free, list(pair), 1)
        times = min(int(left[n]) // k for n, k in held.items())
        for n, k in held.items():
            left[n] -= k * times
        plan.append((times, held))
    return plan


def _tighter_pair(free: np.ndarray, smallest: int, gap: int) -> tuple[int, int] | None:
    """The two unpacked lengths that best fill the gap left by the smallest piece, if they fill more than it did."""
    room = gap + smallest
    lengths = np.flatnonzero(free[: room + 1])
    if not len(lengths):
        return None
    below = np.maximum.accumulate(np.where(free[: room + 1] > 0, np.arange(room + 1), 0))  # the longest free length up to each
    other = below[room - lengths]
    alone = (other == lengths) & (free[lengths] < 2)
    other = np.where(alone, below[np.maximum(lengths - 1, 0)], other)
    total = np.where(other > 0, lengths + other, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(other[best])) if total[best] > smallest else None


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; all other columns stay.

    ``pieces`` has ``length`` (1 to ``capacity``) and, to spread the work, ``doc_id``
    and ``piece``. The sequences have no gaps before their ends. Pieces of one
    length are numbered in slices, so a very common length is not one group.
    """
    pieces = stored(pieces, "pieces")
    slices = max(SLICES, pieces.count() // SLICE_ROWS)
    pieces = pieces.withColumn("_slice", F.expr(f"pmod(xxhash64(doc_id, piece), {slices})"))
    sizes = pieces.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():  # at most a row per length
        counts[length] = n
    places = _places(plan_sequences(counts))
    own = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(own) - 1).join(before, ["length", "_slice"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_slice", "_before")
    kept = [c for c in pieces.columns if c != "_slice"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy().astype(np.int64) for c in ("length", "_rank"))
            row = places[np.searchsorted(places["key"], (length << 48) + rank, "right") - 1]
            nth, sequence = np.divmod(rank - row["rank"], np.maximum(row["times"], 1))
            added = [pa.array(row["sequence"] + sequence, pa.int64()), pa.array(row["offset"] + nth * length, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(c)) for c in kept] + added, names=[*kept, "sequence_id", "offset"])

    schema = ranked.select(kept).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def _places(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """For each length and kind of sequence: the pieces, by rank, that go there. At most a few rows per length."""
    rows, used, sequence = [], Counter(), 0
    for times, held in plan:
        offset = 0
        for n in sorted(held, reverse=True):
            rows.append(((n << 48) + used[n], used[n], times, sequence, offset))
            used[n] += held[n] * times
            offset += held[n] * n
        sequence += times
    kinds = [("key", "i8"), ("rank", "i8"), ("times", "i8"), ("sequence", "i8"), ("offset", "i8")]
    return np.sort(np.array(rows, kinds), order="key")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from placed pieces that still have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most as many as a sequence has tokens
    joined = F.aggregate(parts, F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
