"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import stored

#: Links that a task joins at a time, which bounds its memory.
BLOCK = 1_000_000


def smallest_joined(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links, but for the smallest of each component, with that smallest one."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    i, j = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root != root[root]).any():
            root = root[root]
    hung = root != np.arange(len(nodes))
    return nodes[hung], nodes[root[hung]]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by fewer ones that join the same nodes."""

    def joined() -> pa.RecordBatch:
        u, v = smallest_joined(*(np.concatenate([b.column(k).to_numpy() for b in waiting]) for k in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= BLOCK:
            yield joined()
            waiting, n = [], 0
    if n:
        yield joined()


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is joined to, for every node of ``links`` (a long, b long).

    Each round first joins the links that lie in the same task, without a shuffle.
    Where a node is then still linked with several others, all its neighbours are
    hung on the smallest of them, the larger ones first. The number of rounds
    grows with the logarithm of the longest chain. Rows with a null or equal ends
    are left out.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a != b")
    while True:
        links = stored(stored(links, "links").mapInArrow(_shorten, "u long, v long"), "shorter")
        ends = links.select("u", "v").union(links.select("v", F.lit(None).cast("long")))
        ends = ends.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.max(F.col("v").isNull()).alias("is_end"))
        if not ends.agg(F.max(F.expr("low != high or low is not null and is_end"))).first()[0]:
            return ends.select(F.col("u").alias("node"), F.coalesce("low", "u").alias("component"))
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.union(least)
