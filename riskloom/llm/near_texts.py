"""Group texts whose sets of five-word shingles have a Jaccard similarity over a threshold, exactly.

Two sets can only be similar if they share one of the first shingles of each, in
an order that puts common shingles last (prefix filter). The first shingles make
inverted lists. Two relations between sets keep the work on long lists small:

* Each list has a centre, the set with the largest share of first shingles in
  common with others; that is mostly the text that near copies were made from.
  Each set is first compared with the centre of most of its lists. This joins
  most near copies, and lists within one group need no more work.
* The rest of each list is cut into blocks by the shingles' position in their
  sets. Position and size bound the overlap, so most pairs of blocks are skipped.
* What a set shares with its first partner bounds what it shares with that
  partner's other neighbours, which decides many pairs without their texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.storage import stored

COUNTER_BITS = 20
COUNTER_SLICES = 8
BLOCK = 512
#: Keys of at most this many documents (16 bytes each) are sent to all executors; more are joined by shuffle.
MOST_BROADCAST = 2_000_000


_RANDOM = np.random.default_rng(5)
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)])
_BYTES = _RANDOM.integers(1, 1 << 64, 256, np.uint64)[_LOWER]
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    powers = [np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
    return powers[0], powers[1]


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles; a text with fewer words is one shingle.

    Words are parts between ASCII white space, with A to Z in lower case. A word's
    hash is a polynomial of its bytes, taken from running sums over the text.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _powers(1 << max(14, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[: len(data)])])
    words = (sums[ends] - sums[starts]) * inverses[starts]
    words ^= words >> np.uint64(31)
    n = max(1, len(words) - width + 1)
    out = np.full(n, min(width, len(words)), np.uint64)
    for i in range(min(width, len(words))):
        out = (out ^ words[i : i + n]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text (size and digest of its set), then the task's counts of shingles by hash, in slices."""
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    names = ["doc_id", "n", "set", "slice", "counts"]
    for batch in batches:
        sizes, digests, places = [], [], [np.empty(0, np.int64)]
        for text in batch.column(1):
            found = shingles(text.as_py())
            places.append((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64))
            sizes.append(len(found))
            digests.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None)
        counts += np.bincount(np.concatenate(places), minlength=len(counts)).astype(np.uint32)
        nothing = pa.nulls(len(sizes))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), nothing.cast(pa.int32()), nothing.cast(pa.binary())], names=names)
    parts = [x.tobytes() for x in np.split(counts, COUNTER_SLICES)]
    nothing = pa.nulls(COUNTER_SLICES, pa.int64())
    yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.array(range(COUNTER_SLICES), pa.int32()), pa.array(parts, pa.binary())], names=names)


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[k] = total.get(k, 0) + np.frombuffer(part, np.uint32).astype(np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in total.values()], pa.binary())], names=["slice", "counts"])


def _needed(percent: int):
    """The least overlap of two similar sets of sizes a and b, less than one too high before it is rounded down."""
    return lambda a, b: ((a + b) * percent + 99 + percent) / (100 + percent)


def near_text_groups(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Texts with ``100 * overlap >= percent * union`` are linked; a component's id is
    the smallest ``doc_id`` that links reach. Null texts and texts without words
    are linked with nothing. Shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    read = stored(docs.mapInArrow(_summaries, "doc_id long, n long, set long, slice int, counts binary"), "summaries")
    sets = read.where("slice is null").select("doc_id", "n", "set")
    sliced = read.where("slice is not null").select("slice", "counts").repartition(COUNTER_SLICES, "slice")
    counts = np.zeros((COUNTER_SLICES, (1 << COUNTER_BITS) // COUNTER_SLICES), np.uint32)
    for k, part in sliced.mapInArrow(_sum_counts, "slice int, counts binary").collect():  # always 4 MB
        counts[k] = np.frombuffer(part, np.uint32)
    common = spark.sparkContext.broadcast(counts.ravel())

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed_here = set()  # copies within a task are listed once; 8 bytes for each of its sets
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = []
                for text in batch.column(0)[i : i + 500]:
                    found = shingles(text.as_py())
                    digest = xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)
                    if (n := len(found)) and digest not in listed_here:
                        listed_here.add(digest)
                        first = np.lexsort((found, common.value[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))[: n - -(-n * percent // 100) + 1]
                        rows.append((found[first], digest, n))
                if rows:
                    lengths = [len(r[0]) for r in rows]
                    columns = [np.concatenate([r[0] for r in rows]).view(np.int64), np.repeat(np.array([r[1] for r in rows], np.int64), lengths), np.repeat([r[2] for r in rows], lengths), np.concatenate([np.arange(x) for x in lengths])]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["shingle", "set", "n", "pos"])

    listed = docs.select("text").mapInArrow(prefixes, "shingle long, set long, n int, pos int")
    # Dealt by shingle, both the grouping and the window below find their rows together.
    listed = listed.repartition("shingle").groupBy("shingle", "set").agg(F.first("n").alias("n"), F.first("pos").alias("pos"))
    ends = [F.expr(f"{f}(set) over (partition by shingle order by set)") for f in ("lag", "lead")]
    listed = listed.select("*", F.coalesce(*ends).alias("other")).where("other is not null").drop("other")
    listed = stored(listed, "lists")  # of lists with two sets at least

    met = listed.groupBy("set").agg((F.count("*") / (F.first("n") * (100 - percent) + 100)).alias("share"))
    centres = listed.join(met, "set").groupBy("shingle").agg(F.max_by(F.struct("set", "n", "pos"), F.struct("share", "set")).alias("centre"))
    possible = F.least(F.expr("n - pos"), F.expr("centre.n - centre.pos")) >= F.floor(_needed(percent)(F.col("n"), F.col("centre.n")))
    partners = listed.join(centres, "shingle").where((F.col("centre.set") != F.col("set")) & possible)
    partners = partners.groupBy("set", F.col("centre.set").alias("centre")).agg(F.count("*").alias("k"))
    partners = partners.groupBy("set").agg(F.max_by("centre", F.struct("k", "centre")).alias("first"))
    similar = F.expr(f"100 * overlap >= {percent} * (n_a + n_b - overlap)")
    known = stored(_overlaps(partners.select(F.col("set").alias("a"), F.col("first").alias("b")), sets, docs), "partners")
    links = known.where(similar).select("a", "b")
    more = _remaining(listed, components(links), known, percent)
    decided = more.where("low_overlap >= need").select("a", "b")
    unsure = more.where("low_overlap < need and high_overlap >= need").select("a", "b")
    links = links.union(decided).union(_overlaps(unsure, sets, docs).where(similar).select("a", "b"))

    groups = components(links)
    sets = sets.join(groups, F.col("set") == F.col("node"), "left").select("doc_id", "n", F.coalesce("component", "set").alias("group"))
    smallest = sets.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return sets.join(smallest, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _overlaps(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The sizes ``n_a`` and ``n_b`` and the ``overlap`` of each pair of sets, from one text of each."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = stored(sets.join(wanted, "set").groupBy("set").agg(F.min("doc_id").alias("doc_id")), "wanted")
    texts = docs.join(F.broadcast(wanted) if wanted.count() <= MOST_BROADCAST else wanted, "doc_id").select("set", "text")
    texts = stored(texts, "texts")
    paired = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = functools.lru_cache(maxsize=256)(shingles)
        for batch in batches:
            rows = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = recent(a.as_py()), recent(b.as_py())
                rows.append((len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))))
            found = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(found[:, k]) for k in range(3))], names=["a", "b", "n_a", "n_b", "overlap"])

    return paired.mapInArrow(compare, "a long, b long, n_a long, n_b long, overlap long")


def _flat(lists: pa.ListArray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The fields of all entries of a row of lists, and where each list starts and how long it is."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return [f.to_numpy().astype(np.int64) for f in lists.flatten().flatten()], np.cumsum(sizes) - sizes, sizes


def _remaining(listed: DataFrame, groups: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that may still be similar, with the overlap they need and bounds of the one they have."""
    of = groups.toDF("set", "group")
    entries = listed.join(of, "set", "left").select("shingle", "set", "n", "pos", F.coalesce("group", "set").alias("group"))
    entries = stored(entries, "entries")
    mixed = entries.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size")).where("low != high")
    entries = entries.join(mixed.select("shingle", "size"), "shingle")
    slice_of = F.expr(f"pmod(xxhash64(set), size div {BLOCK} + 1)")
    blocks = entries.groupBy("shingle", F.expr(f"if(size > {BLOCK}, pos div 16, 0)").alias("place"), slice_of.alias("slice")).agg(
        F.collect_list(F.struct("set", "n", "pos", "group")).alias("entries"),  # about BLOCK at most, by the slices
        F.max(F.col("n") - F.col("pos")).alias("left"), F.min("n").alias("least"), F.max("n").alias("most"),
    )
    blocks = stored(blocks, "blocks")
    a, b = blocks.alias("a"), blocks.alias("b")
    ordered = F.expr("(a.place, a.slice) <= (b.place, b.slice)")
    reachable = F.expr(f"least(a.left, b.left) * {100 + percent} >= {percent} * (a.least + b.least) and 100 * a.most >= {percent} * b.least and 100 * b.most >= {percent} * a.least")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & ordered & reachable)
    met = met.select(F.expr("a.entries").alias("x"), F.expr("b.entries").alias("y"), F.expr("a.place = b.place and a.slice = b.slice").alias("same"))
    need = lambda a, b: np.floor(_needed(percent)(a, b)).astype(np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x, x_starts, x_sizes), (y, y_starts, y_sizes) = map(_flat, batch.columns[:2])
            same = batch.column(2).to_numpy(zero_copy_only=False)
            shapes = np.stack([x_sizes, y_sizes, same], axis=1)
            for width, height, one in np.unique(shapes, axis=0):  # blocks of one size are compared together
                rows = np.flatnonzero((shapes == (width, height, one)).all(axis=1))
                for part in np.array_split(rows, len(rows) * width * height // 4_000_000 + 1):
                    s, n, p, g = (f[x_starts[part][:, None] + np.arange(width)][:, :, None] for f in x)
                    t, m, q, h = (f[y_starts[part][:, None] + np.arange(height)][:, None, :] for f in y)
                    fits = (g != h) & (np.minimum(n - p, m - q) >= need(n, m))
                    if one:
                        fits = np.triu(fits)
                    of, i, j = np.nonzero(fits)
                    s, n, t, m = s[of, i, 0], n[of, i, 0], t[of, 0, j], m[of, 0, j]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (np.minimum(s, t), np.maximum(s, t), need(n, m))], names=["a", "b", "need"])

    pairs = met.mapInArrow(compare, "a long, b long, need long").distinct()
    partner = known.select(F.col("a").alias("set"), F.col("b").alias("hub"), F.col("n_a").alias("n"), F.col("n_b").alias("n_hub"), "overlap")
    x = partner.toDF("a", "hub_a", "size_a", "hub_size", "shared_a")
    y = partner.toDF("b", "hub_b", "size_b", "hub_size_b", "shared_b").drop("hub_size_b")
    pairs = pairs.join(x, "a", "left").join(y, "b", "left")
    same = F.col("hub_a") == F.col("hub_b")
    low = F.when(same, F.col("shared_a") + F.col("shared_b") - F.col("hub_size"))
    high = F.when(same, F.least("shared_a", "shared_b") + F.least(F.expr("size_a - shared_a"), F.expr("size_b - shared_b")))
    return stored(pairs.select("a", "b", "need", F.coalesce(low, F.lit(0)).alias("low_overlap"), F.coalesce(high, "need").alias("high_overlap")), "remaining")
