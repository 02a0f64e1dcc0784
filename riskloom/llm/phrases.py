"""Mine phrases: runs of two to four words that occur together more often than their parts suggest.

Texts are cut into chunks where their content says so: at each window of three words
whose hash is a multiple of a constant. Neighbouring chunks share that window. Copied
passages thus give the same chunks wherever they stand, and each distinct chunk is
searched once and counts as often as it occurs. A run of words counts for the chunk in
which it starts before the shared window, so none is missed or counted twice.

Runs are counted from one word upwards. A run can only be frequent if the two runs
without its last and without its first word are, so all others are left out before any
shuffle. Runs are first counted by hash. The hashes of the frequent ones are known to
all tasks as a bit map of fixed size, and only runs in it are then counted as text. Where
two hashes share a bit, a run too many is counted; the exact counts decide.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ranking import top_k_per_group
from riskloom.llm.storage import stored
from riskloom.llm.text_arrays import BREAK, SPACE, joined_ranges, mixed, word_edges, word_hashes

LONGEST = 4
WINDOW = LONGEST - 1
#: One in so many windows starts a new chunk.
CHUNK_WORDS = 16
JOINED_BYTES = 1 << 21
#: Bits of the map of frequent runs: 16 MB for any corpus, sent in slices.
MAP_BITS = 27
MAP_SLICES = 8
UNKNOWN = "und"

_CLEAN = bytes(BREAK if c in b".,;:!?\n\x0b\x0c\r" else SPACE if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACES = re.compile(rb"  +")


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, named by its first one."""
    out = words
    for k in range(1, size):
        out = mixed(out[:-1] * np.uint64(31) + words[k:])
    return out


def chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The chunks of some texts: the text each one is from, its words, and how many of them runs may start with."""
    texts = [_SPACES.sub(b" ", t.translate(_CLEAN)) for t in texts]
    data = b"\n".join(texts)
    raw = np.frombuffer(data, np.uint8)
    starts, ends = word_edges(raw)
    if not len(starts):
        return np.empty(0, np.int64), [], np.empty(0, np.int64)
    joined = (starts[1:] - ends[:-1] == 1) & (raw[ends[:-1]] == SPACE)  # with the next word, in one piece
    first = np.concatenate([[True], ~joined])
    whole = np.convolve(joined, np.ones(WINDOW - 1, int), "valid") == WINDOW - 1 if len(joined) >= WINDOW - 1 else np.empty(0, bool)
    cut = first.copy()
    cut[: len(whole)] |= whole & (_run_hashes(word_hashes(raw, starts, ends), WINDOW)[: len(whole)] % np.uint64(CHUNK_WORDS) == 0)
    begin = np.flatnonzero(cut)
    stop = np.append(begin[1:], len(starts))
    shared = np.append(~first[begin[1:]], False)
    last = np.where(shared, stop + WINDOW, stop) - 1
    chunks = [data[i:j] for i, j in zip(starts[begin].tolist(), ends[last].tolist())]
    return np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts[begin], "right"), chunks, stop - begin


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        for i, j in joined_ranges(texts, JOINED_BYTES):
            of, chunks, starts = chunk_texts(texts[i:j])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of + i)), pa.array(chunks, pa.binary()), pa.array(starts, pa.int64())], names=["lang", "chunk", "starts"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > JOINED_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _count_runs(dictionary: DataFrame, size: int, least: int, shorter) -> DataFrame:
    """Count the runs of ``size`` words by hash and the frequent ones of a word less, which ``shorter`` tells, as text.

    Only those that occur ``least`` times are returned. ``phrase`` is null where only the hash is known.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _merged(batches):
            langs, chunks = table.column("lang").to_pylist(), table.column("chunk").to_pylist()
            can_start, times = table.column("starts").to_numpy(), table.column("n").to_numpy()
            data = b"\n".join(chunks)
            raw = np.frombuffer(data, np.uint8)
            starts, ends = word_edges(raw)
            of = np.searchsorted(np.cumsum([len(c) + 1 for c in chunks]), starts, "right")
            counted = np.arange(len(of)) - np.searchsorted(of, of) < can_start[of]
            seeds = {lang: zlib.crc32(lang.encode()) for lang in set(langs)}
            words = mixed(word_hashes(raw, starts, ends) + np.array([seeds[x] for x in langs], np.uint64)[of])

            def totals(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                keys, one, which = np.unique(hashes[at], return_index=True, return_inverse=True)
                return keys.view(np.int64), at[one], np.bincount(which, times[of[at]], len(keys)).astype(np.int64)

            n = max(0, len(words) - size + 1)
            good = (of[:n] == of[size - 1 :]) & counted[:n]
            if shorter is not None and len(words) >= size - 1:
                less = _run_hashes(words, size - 1)
                slot = less >> np.uint64(64 - MAP_BITS)
                known = (shorter.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                good &= known[:-1] & known[1:]
                named = np.flatnonzero(known & (of[: len(less)] == of[size - 2 :]) & counted[: len(less)])
                keys, one, total = totals(less, named)
                runs = [data[i:j] for i, j in zip(starts[one].tolist(), ends[one + size - 2].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([langs[i] for i in of[one].tolist()], pa.string()), pa.array(runs, pa.binary()), pa.array(keys), pa.array(total)], names=["lang", "phrase", "key", "n"])
            if size <= LONGEST and n:
                keys, _, total = totals(_run_hashes(words, size), np.flatnonzero(good))
                yield pa.RecordBatch.from_arrays([pa.nulls(len(keys), pa.string()), pa.nulls(len(keys), pa.binary()), pa.array(keys), pa.array(total)], names=["lang", "phrase", "key", "n"])

    found = dictionary.mapInArrow(count, "lang string, phrase binary, key long, n long")
    found = found.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(found.withColumn("phrase", F.col("phrase").cast("string")), f"runs_{size}")


def _bit_map(runs: DataFrame) -> np.ndarray:
    """The first bits of the runs' hashes as a map of 2 ** MAP_BITS bits."""
    part_bits = MAP_BITS - MAP_SLICES.bit_length() + 1

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            slots = batch.column(0).to_numpy()
            for part in np.unique(slots >> part_bits).tolist():
                bits = parts.setdefault(part, np.zeros(1 << part_bits, np.uint8))
                bits[slots[slots >> part_bits == part] & ((1 << part_bits) - 1)] = 1
        packed = [zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1) for bits in parts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.int64()), pa.array(packed, pa.binary())], names=["part", "bits"])

    slots = runs.select(F.shiftrightunsigned("key", 64 - MAP_BITS).alias("slot"))
    dealt = slots.repartition(MAP_SLICES, F.shiftright("slot", part_bits))
    out = np.zeros((MAP_SLICES, (1 << part_bits) // 8), np.uint8)
    for part, bits in dealt.mapInArrow(draw, "part long, bits binary").collect():  # each part comes from one task
        out[part] = np.frombuffer(zlib.decompress(bits), np.uint8)
    return out.ravel()


def frequent_runs(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All runs of one to four words that occur ``least`` times (``lang``, ``phrase``, ``size``, ``n``), and each language's number of words."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("binary"))
    chunks = texts.mapInArrow(_chunks, "lang string, chunk binary, starts long")
    dictionary = stored(chunks.groupBy("lang", "chunk", "starts").agg(F.count("*").alias("n")), "chunks")
    shorter, found = None, []
    for size in range(1, LONGEST + 2):
        runs = _count_runs(dictionary, size, least, shorter)
        found.append(runs.where("phrase is not null").select("lang", "phrase", F.lit(size - 1).alias("size"), "n"))
        if size <= LONGEST:
            shorter = docs.sparkSession.sparkContext.broadcast(_bit_map(runs.where("phrase is null")))
    all_runs = functools.reduce(DataFrame.union, found[1:])
    return all_runs, dictionary.groupBy("lang").agg(F.sum(F.col("starts") * F.col("n")).alias("n"))


def _part(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Return each language's strongest ``most`` phrases.

    Words are what stands between spaces and tabs, with A to Z in lower case; phrases do
    not cross ``.,;:!?`` or line breaks. A phrase of ``a`` occurrences is cut in two where
    that gives the lowest ``score``, 2000000 * a / (l + r), with ``l`` and ``r`` the parts'
    occurrences. Phrases that mostly (80 %) occur within one longer phrase are left out.
    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. Null languages count as ``und``; null and empty texts have no words.
    """
    runs, sizes = frequent_runs(docs, least, lang_col, text_col)
    phrases = runs.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    sides = F.array(F.struct(F.lit(True).alias("left"), F.expr(_part("1", "k")).alias("part")), F.struct(F.lit(False).alias("left"), F.expr(_part("k + 1", "size - k")).alias("part")))
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(sides).alias("side")).select("lang", "phrase", "a", "k", "side.*")
    sides = sides.join(runs.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    cuts = sides.groupBy("lang", "phrase", "a", "k").agg(F.max(F.expr("if(left, n, null)")).alias("l"), F.max(F.expr("if(left, null, n)")).alias("r"))
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)")  # exact beyond 64 bits
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    within = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most, "phrase")
    return ranked.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
