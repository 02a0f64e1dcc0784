"""A compact archive of token ids: canonical, length-limited Huffman codes in independent blocks.

The codes come from the counts of all ids. An archive is a folder with two
Parquet tables:

* ``codebook``: the code length of each id. Codes are canonical, so the lengths
  define them: shorter codes first, equal lengths in ascending order of id.
* ``blocks``: one row per block of whole documents, in ascending order of
  document id (``part``, then ``block``), with the number of the part's tokens before it,
  the documents' ids and numbers of tokens, the coded bits, and a checkpoint for every SEGMENT tokens: the number
  of bits that these tokens take. Each document starts on a whole byte. A block
  can be decoded without any other, and all its segments at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.storage import stored

SEGMENT = 64
LONGEST_CODE = 16
BLOCK_TOKENS = 1 << 18
PART_TOKENS = 1 << 24
BLOCKS = "part int, block int, first long, tokens long, doc_ids array<long>, n_tokens array<int>, checkpoints array<int>, bits binary"
BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("first", pa.int64()),
        ("tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())),
        ("checkpoints", pa.list_(pa.int32())),
        ("bits", pa.binary()),
    ]
)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Best code length per symbol with none over ``longest``, by merging packages; 0 for a symbol that never occurs."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(np.ceil(np.log2(len(used)))))
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    rows, packages = [], np.empty(0)
    for _ in range(longest):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        rows.append(rank < len(leaves))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_leaf in reversed(rows):
        n_leaves = int(is_leaf[:take].sum())
        lengths[order[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol, as a number of ``lengths`` bits."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        steps = np.left_shift(1, top - lengths[order])
        codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order])
    return codes


def encode_ids(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Code documents that lie one after the other in ``ids``: their bytes, bytes per document, bits per segment."""
    bits = lengths[ids]
    ends = np.concatenate([[0], np.cumsum(bits)])
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    doc_bytes = (ends[firsts[1:]] - ends[firsts[:-1]] + 7) // 8
    shift = 8 * np.concatenate([[0], np.cumsum(doc_bytes)[:-1]]) - ends[firsts[:-1]] if len(sizes) else np.empty(0, np.int64)
    at = ends[:-1] + np.repeat(shift, sizes)
    value = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    words = int(doc_bytes.sum()) // 4 + 3
    # each bit is set once, so sums are the same as "or"; they stay below 2^32, which doubles hold exactly
    total = np.bincount(at >> 5, (value >> np.uint64(32)).astype(float), words) + np.bincount((at >> 5) + 1, (value & np.uint64(0xFFFFFFFF)).astype(float), words)
    n_segments = -(-sizes // SEGMENT)
    first = np.repeat(firsts[:-1], n_segments) + SEGMENT * _within(n_segments)
    last = np.minimum(first + SEGMENT, np.repeat(firsts[1:], n_segments))
    return total.astype(">u4").tobytes()[: int(doc_bytes.sum())], doc_bytes, ends[last] - ends[first]


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each group of a row of groups."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For each string of as many bits as the longest code has: the symbol that it starts with."""
    top = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.zeros(1 << top, np.int64)
    filled = np.repeat(order, np.left_shift(1, top - lengths[order]))
    table[: len(filled)] = filled
    return table, top


def decode_block(bits: bytes, n_tokens: np.ndarray, checkpoints: np.ndarray, lengths: np.ndarray, table: np.ndarray, top: int) -> np.ndarray:
    """All ids of a block. Segments are decoded side by side, one token of each at a time."""
    data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.int64)
    n_segments = -(-n_tokens // SEGMENT)
    of_doc = np.repeat(np.arange(len(n_tokens)), n_segments)
    doc_bytes = (np.bincount(of_doc, checkpoints, len(n_tokens)).astype(np.int64) + 7) // 8
    before = np.cumsum(checkpoints) - checkpoints
    first = np.cumsum(n_segments) - n_segments
    at = before - before[first[of_doc]] + 8 * (np.cumsum(doc_bytes) - doc_bytes)[of_doc]
    to = np.repeat(np.cumsum(n_tokens) - n_tokens, n_segments) + SEGMENT * _within(n_segments)
    left = np.minimum(SEGMENT, np.repeat(n_tokens, n_segments) - SEGMENT * _within(n_segments))
    out = np.empty(int(n_tokens.sum()), np.int64)
    for step in range(SEGMENT):
        if step and (left <= step).any():
            live = left > step
            at, to, left = at[live], to[live], left[live]
        byte = at >> 3
        window = (data[byte] << 24) | (data[byte + 1] << 16) | (data[byte + 2] << 8) | data[byte + 3]
        symbol = table[(window >> (32 - top - (at & 7))) & ((1 << top) - 1)]
        out[to + step] = symbol
        at = at + lengths[symbol]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])


def write_archive(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (doc_id long, ids binary as from ``token_ids``) as an archive to the new folder ``path``.

    Rows without ids are kept as documents of no tokens; equal document ids stay
    side by side in any order, and a null document id comes first.
    """
    spark = tokens.sparkSession
    tokens = stored(tokens, "tokens")
    counted = tokens.where("ids is not null").select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = np.array([tuple(r) for r in counted.collect()], np.int64).reshape(-1, 2)  # a row per entry of the vocabulary
    counts = np.zeros(int(found[:, 0].max(initial=0)) + 1, np.int64)
    counts[found[:, 0]] = found[:, 1]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    known = np.flatnonzero(lengths)
    codebook = spark.createDataFrame([(int(i), int(lengths[i])) for i in known], "id int, length int")
    codebook.coalesce(1).write.parquet(f"{path}/codebook")

    n_parts = int(counts.sum()) // PART_TOKENS + 1
    cuts = tokens.agg(F.percentile_approx("doc_id", [k / n_parts for k in range(1, n_parts)], 100 * n_parts)).first()[0] if n_parts > 1 else []
    cuts = np.array(sorted(set(cuts or [])), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) // 4 if x is not None else 0 for x in batch.column(1).to_pylist()])
            for i, j in _runs(sizes):
                rows = batch.slice(i, j - i)
                ids = np.frombuffer(b"".join(x or b"" for x in rows.column(1).to_pylist()), "<u4")
                bits, doc_bytes, checkpoints = encode_ids(ids, sizes[i:j], lengths, codes)
                ends = np.cumsum(doc_bytes)
                doc_ids = rows.column(0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.searchsorted(cuts, doc_ids.fill_null(-(1 << 63)).to_numpy()), pa.int32()),
                        doc_ids,
                        pa.array(sizes[i:j], pa.int32()),
                        _lists(checkpoints, -(-sizes[i:j] // SEGMENT), pa.int32()),
                        pa.array([bits[e - n : e] for e, n in zip(ends, doc_bytes, strict=True)], pa.binary()),
                    ],
                    names=["part", "doc_id", "n", "checkpoints", "bits"],
                )

    coded = tokens.mapInArrow(encode, "part int, doc_id long, n int, checkpoints array<int>, bits binary")
    coded = coded.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "doc_id")
    coded.mapInArrow(_to_blocks, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _runs(sizes: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a row of documents into runs of about ``most`` tokens, to bound the memory of one step."""
    run = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    yield from ((i, j) for i, j in zip(edges, edges[1:]) if j > i)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join coded documents, sorted by part and document, into blocks of about BLOCK_TOKENS."""
    part, block, first, tokens, rows = None, 0, 0, 0, []

    def full() -> pa.RecordBatch:
        ids, sizes, checkpoints, bits = zip(*rows, strict=True)
        row = {"part": part, "block": block, "first": first, "tokens": tokens, "doc_ids": ids, "n_tokens": sizes, "checkpoints": np.concatenate(checkpoints), "bits": b"".join(bits)}
        return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in (0, 1, 2)]
        checkpoints, coded = batch.column(3), batch.column(4)
        for k, (of, doc_id, n) in enumerate(zip(*columns, strict=True)):
            if rows and (of != part or tokens >= BLOCK_TOKENS):
                yield full()
                block, first, tokens, rows = block + 1, first + tokens, 0, []
            if of != part:
                part, block, first = of, 0, 0
            rows.append((doc_id, n, checkpoints[k].values.to_numpy(), coded[k].as_py()))
            tokens += n
    if rows:
        yield full()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Decode an archive: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = sorted(map(tuple, blocks.groupBy("part").agg(F.sum("tokens")).collect()))  # a row per PART_TOKENS tokens
    starts, before = {}, 0
    for part, tokens in totals:
        starts[part] = before
        before += tokens
    book = spark.read.schema("id int, length int").parquet(f"{path}/codebook").collect()  # a row per entry of the vocabulary
    lengths = np.zeros(max([0, *(r.id for r in book)]) + 1, np.int64)
    for r in book:
        lengths[r.id] = r.length

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, top = decode_table(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                part, first, bits = batch.column(0)[k].as_py(), batch.column(1)[k].as_py(), batch.column(5)[k].as_py()
                n_tokens = batch.column(3)[k].values.to_numpy().astype(np.int64)
                ids = decode_block(bits, n_tokens, batch.column(4)[k].values.to_numpy().astype(np.int64), lengths, table, top)
                ends = np.cumsum(n_tokens)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(2)[k].values,
                        pa.array(starts[part] + first + ends - n_tokens, pa.int64()),
                        pa.array(n_tokens, pa.int64()),
                        pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends, n_tokens, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    columns = blocks.select("part", "first", "doc_ids", "n_tokens", "checkpoints", "bits")
    return columns.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
