"""Find pairs of vectors with a high cosine by cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform rotate a vector; its
hash is the axis it then lies closest to. A bucket joins the hashes of several
rotations. Each vector is filed in its own bucket and also probes those where
one hash is the second best. All pairs that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.storage import stored

BLOCK = 1000
#: Parts in which the copies of one vector are merged, so that no task gets all of them.
COPY_SLICES = 64


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each column; the number of rows is a power of two."""
    n = len(x)
    step = 1
    while step < n:
        x = x.reshape(n // (2 * step), 2, step, -1)
        x = np.stack([x[:, 0] + x[:, 1], x[:, 0] - x[:, 1]], axis=1)
        step *= 2
    return x.reshape(n, -1) / np.sqrt(n)


def bucket_codes(vectors: np.ndarray, tables: int, depth: int, seed: int) -> np.ndarray:
    """For each vector and table: its own bucket, then the ``depth`` buckets that it probes."""
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, depth, 3, size, 1))
    codes = np.zeros((len(vectors), tables, depth + 1), np.int64)
    for start in range(0, len(vectors), BLOCK):
        part = vectors[start : start + BLOCK]
        padded = np.zeros((size, len(part)))
        padded[: vectors.shape[1]] = part.T
        column = np.arange(len(part))
        for t in range(tables):
            for d in range(depth):
                x = padded
                for sign in signs[t, d]:
                    x = hadamard(x * sign)
                far = np.abs(x)
                first = far.argmax(axis=0)
                far[first, column] = -1
                second = far.argmax(axis=0)
                hashes = [2 * top + (x[top, column] < 0) for top in (first, second)]
                for k in range(depth + 1):
                    own = codes[start : start + BLOCK, t, k]
                    own *= 2 * size
                    own += hashes[int(k == d + 1)]
    return codes


def _hash(tables: int, depth: int, seed: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list] = {}
            for vec_id, vector, weight in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if vector.is_valid and len(vector) and not vector.values.null_count:
                    x = vector.values.to_numpy(zero_copy_only=False)
                    if np.isfinite(x).all() and (most := np.abs(x).max()) > 0:
                        x = x / most
                        by_size.setdefault(len(x), []).append((vec_id, x / np.linalg.norm(x), weight))
            for size, rows in by_size.items():
                units = np.array([r[1] for r in rows])
                codes = bucket_codes(units, tables, depth, seed)
                columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()), pa.array(np.full(len(rows), size), pa.int32())]
                columns += [pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * (x.size // len(rows)), x.ravel()) for x in (units, codes)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "weight", "size", "unit", "codes"])

    return hashed


def _pairs_within(starts: np.ndarray, sizes: np.ndarray, units: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of the same group with a cosine of ``least`` or more; groups of one size are compared together."""
    found = [np.empty((2, 0), np.int64)]
    for size in np.unique(sizes[sizes > 1]):
        groups = starts[sizes == size]
        for part in np.array_split(groups, len(groups) * int(size) * (int(size) + units.shape[1]) // 4_000_000 + 1):
            x = units[part[:, None] + np.arange(size)]
            of, i, j = np.nonzero(np.triu(x @ x.transpose(0, 2, 1) >= least, 1))
            found.append(np.stack([part[of] + i, part[of] + j]))
    i, j = np.concatenate(found, axis=1)
    return i, j


def _compare(least: float, tables: int, depth: int):
    """Link the members of each bucket; rows come sorted by bucket, and a bucket may go on in the next batch."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, weight, t, own, s, same = (rows[c].to_numpy() for c in ("vec_id", "weight", "t", "own", "s", "same"))
        flat = lambda c: rows[c].combine_chunks().flatten().to_numpy()
        edges = np.append(np.flatnonzero(_new_group(rows)), len(ids))
        i, j = _pairs_within(edges[:-1], np.diff(edges), flat("unit").reshape(len(ids), -1), least)
        meet = (own[i] | own[j]) & (same[i] | (s[i] != s[j]))
        i, j = i[meet], j[meet]
        i, j = np.where(ids[i] < ids[j], (i, j), (j, i))
        # count a pair in the first table where it meets, and there only in one bucket
        codes = flat("codes").reshape(len(ids), tables, depth + 1)
        fresh = np.ones(len(i), bool)
        for e in range(tables):
            a, b = codes[i, e], codes[j, e]
            forth, back = (a == b[:, :1]).any(axis=1), (b == a[:, :1]).any(axis=1)
            fresh &= np.where(e < t[i], ~(forth | back), (e > t[i]) | own[j] | ~forth)
        i, j = i[fresh], j[fresh]
        root = ids.copy()
        while True:
            before = root.copy()
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
            if (root == before).all():
                break
        n = np.zeros(len(ids), np.int64)
        np.add.at(n, i, weight[j])
        np.add.at(n, j, weight[i])
        return pa.RecordBatch.from_arrays([pa.array(x[n > 0]) for x in (ids, n, root)], names=["vec_id", "n", "root"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            waiting = None
            # the last bucket may not be complete, and vectors of one length are compared at a time
            last = int(np.flatnonzero(_new_group(rows))[-1]) if rows.num_rows else 0
            yield from map(links, _by_length(rows.slice(0, last)))
            waiting = rows.slice(last)
        if waiting:
            yield from map(links, _by_length(waiting))

    return compared


def _new_group(rows: pa.Table) -> np.ndarray:
    """Whether each row is the first of its bucket's piece."""
    keys = np.stack([rows[c].to_numpy().astype(np.int64) for c in GROUP], axis=1)
    return np.concatenate([np.ones(min(1, len(keys)), bool), (keys[1:] != keys[:-1]).any(axis=1)])


def _by_length(rows: pa.Table) -> Iterator[pa.Table]:
    """Cut sorted rows where the length of their vectors changes."""
    edges = [0, *(np.flatnonzero(np.diff(rows["size"].to_numpy())) + 1).tolist(), rows.num_rows]
    yield from (rows.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j > i)


GROUP = ["size", "t", "bucket", "x", "y"]


def near_vectors(vectors: DataFrame, least: float = 0.95, tables: int = 8, depth: int = 3, seed: int = 7, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more that
    meet in some table; a component's id is the smallest id that links reach, and
    that vector is kept. Vectors that are null, empty or zero, or that hold nulls,
    infinities or NaN, are linked with nothing, and so are vectors of different
    lengths. Rows that repeat an id are one vector, the smallest of them. Equal
    vectors are compared as one that counts as often as it occurs. More
    ``tables`` find more pairs; more ``depth`` makes smaller buckets and suits
    larger tables.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    unique = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # two hashes of 64 bits tell vectors apart
    equal = {"h": F.xxhash64("vector"), "g": F.xxhash64(F.lit(1), "vector"), "part": F.expr(f"pmod(xxhash64(vec_id), {COPY_SLICES})")}
    unique = unique.withColumns(equal)
    merged = stored(unique.groupBy(*equal).agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")), "merged")
    distinct = unique.join(merged.select(F.col("first").alias("vec_id"), "weight"), "vec_id").select("vec_id", "vector", "weight")
    filed = stored(distinct.mapInArrow(_hash(tables, depth, seed), "vec_id long, weight long, size int, unit array<double>, codes array<long>"), "filed")
    key = ["size", "t", "bucket"]
    entries = filed.select("vec_id", "size", F.posexplode("codes").alias("place", "bucket"))
    entries = entries.select("vec_id", "size", F.expr(f"place div {depth + 1}").cast("int").alias("t"), "bucket", (F.col("place") % (depth + 1) == 0).alias("own"))
    counts = entries.groupBy(key).agg(F.count("*").alias("n"), F.count_if("own").alias("n_own")).where("n > 1 and n_own > 0")
    # a full bucket is cut into slices, and each pair of slices is one piece of work
    met = entries.join(counts.select(*key, F.expr(f"n div {BLOCK} + 1").alias("slices")), key).withColumn("s", F.expr("pmod(xxhash64(vec_id), slices)"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0L, slices - 1)"))).withColumn("x", F.least("s", "other")).withColumn("y", F.greatest("s", "other"))
    met = met.drop("other", "slices").withColumn("same", F.expr("x = y")).join(filed.select("vec_id", "weight", "unit", "codes"), "vec_id")
    met = met.repartition(*GROUP).sortWithinPartitions(*GROUP)
    found = stored(met.mapInArrow(_compare(least, tables, depth), "vec_id long, n long, root long"), "links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    linked = filed.select("vec_id", "weight").join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    linked = linked.select(F.col("vec_id").alias("first"), (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    members = merged.drop("weight").join(linked, "first").drop("first")
    members = unique.select("vec_id", *equal).join(members, list(equal)).select("vec_id", "n_links", "component_id")
    joined = vectors.select("vec_id").join(members, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
