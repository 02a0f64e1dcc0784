"""Training rows as blocks of arrays, for learners that pass over them many times.

A learner sends what it knows so far to all blocks, adds up the small arrays they
return, and goes on from there. The arrays' size depends on the model, not on the number of rows.

Blocks of many partitions stay cached where they are, and each pass is a job. If all rows
fit into one partition, every pass would be a job of one task. Then the rows go to all
executors instead, and each fit of a search runs all its passes in a task of its own. Both
ways run the same code.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: Stored results of ``mapped`` between checkpoints, which keep what a lost executor has to repeat short.
CHECKPOINT_EVERY = 8
Fit, Fitted = TypeVar("Fit"), TypeVar("Fitted")


class Block(NamedTuple):
    """Some rows: their features, 0/1 labels and cross-validation folds."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray


def row_blocks(train: DataFrame) -> RDD:
    """The rows of ``features`` (a vector), ``label`` and ``fold`` as cached blocks; a null fold is 0."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(i, BLOCK_ROWS)
                arrays = [part.column(0).flatten().to_numpy(), part.column(1).to_numpy(), part.column(2).to_numpy().astype(np.float64)]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=["x", "y", "fold"])

    rows = train.select(vector_to_array("features"), F.col("label").cast("double"), F.coalesce(F.col("fold"), F.lit(0)).cast("int"))
    packed = rows.mapInArrow(pack, "x binary, y binary, fold binary").rdd

    def unpack(row: Any) -> Block:
        x, y, fold = map(np.frombuffer, row)
        return Block(x.reshape(len(y), -1), y, fold.astype(np.int64))

    return packed.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


class SpreadRows:
    """Blocks that lie cached in many partitions."""

    #: Learners store what they know of each row after so many steps; in between they work it out from the last steps.
    stored_every = 5

    def __init__(self, blocks: RDD, generation: int = 0):
        self.blocks, self.generation = blocks, generation

    def summed(self, of_block: Callable[[Any], np.ndarray]) -> np.ndarray:
        """The sum of an array per block, added up in each task first and then between tasks."""

        def of_task(part: Iterator[Any]) -> Iterator[np.ndarray]:
            total = None
            for block in part:
                total = of_block(block) if total is None else total + of_block(block)
            if total is not None:
                yield total

        return self.blocks.mapPartitions(of_task).treeReduce(operator.add)

    def mapped(self, change: Callable[[Any], Any]) -> SpreadRows:
        """The changed blocks, stored."""
        out = SpreadRows(self.blocks.map(change).persist(StorageLevel.MEMORY_AND_DISK), self.generation + 1)
        if out.generation % CHECKPOINT_EVERY == 0:
            out.blocks.checkpoint()
        out.blocks.count()
        return out

    def release(self) -> None:
        self.blocks.unpersist()


class HeldRows:
    """Blocks that a task holds all of."""

    stored_every = 1  # storing costs nothing here

    def __init__(self, blocks: list):
        self.blocks = blocks

    @classmethod
    def joined(cls, blocks: list[Block], n: int) -> HeldRows:
        """Every ``n`` blocks as one, which takes fewer steps for the same rows."""
        return cls([Block(*map(np.concatenate, zip(*blocks[i : i + n]))) for i in range(0, len(blocks), n)])

    def summed(self, of_block: Callable[[Any], np.ndarray]) -> np.ndarray:
        return sum(map(of_block, self.blocks[1:]), of_block(self.blocks[0]))

    def mapped(self, change: Callable[[Any], Any]) -> HeldRows:
        return HeldRows([change(b) for b in self.blocks])

    def release(self) -> None:
        self.blocks = []


def fit_all(blocks: RDD, fits: list[Fit], learn: Callable[[SpreadRows | HeldRows, list[Fit]], list[Fitted]], joined: int = 1) -> list[Fitted]:
    """What ``learn`` returns for each fit: all of them together, or each in a task if one partition holds all rows.

    Such a task gets every ``joined`` blocks as one.
    """
    if blocks.getNumPartitions() > 1:
        return learn(SpreadRows(blocks), fits)
    held = blocks.context.broadcast(blocks.collect())  # one partition, so bounded
    return blocks.context.parallelize(fits, len(fits)).map(lambda fit: learn(HeldRows.joined(held.value, joined), [fit])[0]).collect()
