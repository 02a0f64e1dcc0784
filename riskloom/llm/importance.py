"""Draw the documents that look most like a target text collection (importance resampling).

Words, pairs and triples of words are hashed into buckets. A document's weight is
the sum, over its features, of how much likelier their buckets are in the target than in
the documents as a whole. Adding Gumbel noise to the weights and taking the highest draws
documents without replacement, in proportion to their importance.

The texts of a batch are joined with a separator and searched for words once. Where each
document starts tells which words belong together, so that no feature spans two documents.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.row_numbers import numbered
from riskloom.llm.text_arrays import joined_ranges

#: Words in lower-cased UTF-8: digits, letters a to z, and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
N_BUCKETS = 10_000
#: Texts are joined up to this many bytes; a longer one is searched alone.
JOINED_BYTES = 1 << 20


def _one_byte_table() -> np.ndarray:
    """What a CRC-32 register becomes when a zero byte follows, for each value of its lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_NEXT = _one_byte_table()
_SPACE = np.uint32(zlib.crc32(b" "))


def _shift(crc: np.ndarray, tables: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """The part of a joined string's CRC that its first string's ``crc`` gives; ``tables[which]`` is for the second's length."""
    flat, at = tables.reshape(-1), np.asarray(which) * 1024
    return flat[at + (crc & 255)] ^ flat[at + 256 + (crc >> 8 & 255)] ^ flat[at + 512 + (crc >> 16 & 255)] ^ flat[at + 768 + (crc >> 24)]


@functools.lru_cache(maxsize=64)
def _power_table(k: int) -> np.ndarray:
    """The table for 2^k following bytes. CRCs are linear, so a table per byte of the register is enough."""
    if k:
        half = _power_table(k - 1)
        return _shift(half, half)
    register = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]).reshape(-1)
    return (register >> 8) ^ _NEXT[register & 255]


@functools.lru_cache(maxsize=4096)
def _length_table(length: int) -> np.ndarray:
    table = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]).reshape(-1)
    for k in range(length.bit_length()):
        if length >> k & 1:
            table = _shift(table, _power_table(k))
    return table


def feature_buckets(texts: list[bytes], n_buckets: int = N_BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature of some texts, and each text's number of words.

    A feature is a run of one to three words joined by a space; its bucket is its CRC-32
    modulo ``n_buckets``. The CRC of a run follows from those of its words.
    """
    joined = b"\0".join(texts).lower()  # changes A to Z only
    found = [*WORD.finditer(joined)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    words = [m[0] for m in found]
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    lengths, kind = np.unique(np.fromiter(map(len, words), np.int64, len(words)), return_inverse=True)
    tables = np.stack([_length_table(n) for n in lengths.tolist()])
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    of = np.searchsorted(starts, np.fromiter((m.start() for m in found), np.int64, len(found)), "right") - 1
    owners, buckets, run = [of], [crc % n_buckets], crc
    for width in (2, 3):
        if len(words) < width:
            break
        spaced = (run[:-1] >> 8) ^ _NEXT[run[:-1] & 255] ^ _SPACE
        run = _shift(spaced, tables, kind[width - 1 :]) ^ crc[width - 1 :]
        whole = of[: 1 - width] == of[width - 1 :]
        owners.append(of[: 1 - width][whole])
        buckets.append(run[whole] % n_buckets)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64), np.bincount(of, minlength=len(texts))


def bucket_counts(docs: DataFrame, n_buckets: int = N_BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket: one number per bucket, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).to_pylist()]
            for i, j in joined_ranges(texts, JOINED_BYTES):
                total += np.bincount(feature_buckets(texts[i:j], n_buckets)[1], minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(n_buckets, np.int64)
    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the source, rounded down."""
    size = len(source)
    all_target, all_source = float(target.sum() + size), float(source.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for t, s in zip(target.tolist(), source.tolist(), strict=True)], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """1000 times a Gumbel variable, rounded down, that depends on seed and id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) of every row; a null text has no words."""
    known = docs.sparkSession.sparkContext.broadcast(gains)  # a number per bucket

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).to_pylist()]
            parts = [np.empty((3, 0), np.int64)]
            for i, j in joined_ranges(texts, JOINED_BYTES):
                of, bucket, n_words = feature_buckets(texts[i:j], len(known.value))
                weight = np.bincount(of, known.value[bucket], j - i)  # sums of whole numbers, exact in doubles
                parts.append(np.stack([n_words, np.bincount(of, minlength=j - i), weight.astype(np.int64)]))
            columns = np.concatenate(parts, axis=1)
            score = columns[2] + np.array([_noise(seed, x) for x in ids], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (*columns, score))], names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by importance for ``target`` (a table with a column ``text``).

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, a row per
    document. Drawn ones have ranks from 1, by descending score and ascending id; the others
    have none. Rows with the same id get the same noise. Without a target text, all features
    count alike; empty tables give an empty result.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs, text_col=text_col))
    short = F.col("n_words") < least_words
    rows = numbered(weigh(docs, gains, seed, id_col, text_col), [short, F.col("score").desc(), F.col("doc_id")], "rank")
    drawn = rows.where(~short).count() * percent // 100
    return rows.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
