"""Helpers for Arrow functions that work on whole groups of sorted rows."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

HELD_BYTES = 16 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand long rows to Python in batches of at most ``size`` for jobs that run inside.

    By default a batch of long texts takes up to 64 MB, several times over.
    """
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def keep_batches_small(spark: SparkSession, size: str = "4m", rows: int = 512) -> None:
    """As ``small_batches``, from now on: for frames that the caller runs later.

    Parquet files are read ``rows`` rows at a time then, since Spark holds whole batches of texts.
    """
    spark.conf.set(_BATCH_BYTES, size)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the first row of each group (and the end).

    The rows of a group must follow one another.  A group is held in memory, so
    its size has to be bounded by the caller.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count == 0 or count < rows and sum(b.nbytes for b in held) < HELD_BYTES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = group_starts(table, keys)
        cut = int(starts[-1])
        if cut:
            yield table.slice(0, cut), np.append(starts[:-1], cut)
        held, count = table.slice(cut).to_batches(), table.num_rows - cut
    if count:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(group_starts(table, keys), table.num_rows)


def releasing(batches: Iterator) -> Iterator:
    """``batches``; after the last, free memory goes back to the system.

    Spark keeps Python workers for later tasks, beside stages that need the memory.
    """
    yield from batches
    gc.collect()
    pa.default_memory_pool().release_unused()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


class Forest:
    """Union-find over row numbers that remembers the links that joined trees."""

    def __init__(self, n: int):
        self.parent = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = int(self.parent[i])
        return i

    def join(self, a: int, b: int) -> None:
        x, y = self.root(a), self.root(b)
        if x != y:
            self.parent[max(x, y)] = min(x, y)
            self.links.append((a, b))

    def flatten(self) -> np.ndarray:
        """The root of every row."""
        while True:
            above = self.parent[self.parent]
            if np.array_equal(above, self.parent):
                return self.parent
            self.parent = above
