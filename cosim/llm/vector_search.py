"""Nearest neighbours by multi-index hashing of binary codes.

Learned rotations turn vectors into binary codes whose Hamming distance follows the
angle.  Codes are cut into substrings, and each substring has an index.  A code
within radius r of a query agrees with it up to r / m bits in at least one of m
substrings, so probing the indexes finds all codes within the radius.  These are
ranked by their inner products on the original vectors.

Vectors are dealt into shards and queries into blocks, each pair one task of
bounded size; the best of each shard are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosim.session import materialize
from cosim.sources.tables import read_table

ROTATIONS = 4
ROUNDS = 20
SUBSTRINGS = 16
SHARD_ROWS = 8_192
BLOCK_ROWS = 2_048
SAMPLE_ROWS = 4_000


@dataclass
class CodeModel:
    """Centre, rotations and the radius that holds nearly all neighbours of a sample."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector, the same for any positive multiple of it."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.centre) @ self.rotations > 0, axis=1)


def _rotation(unit: np.ndarray, seed: int) -> np.ndarray:
    """A rotation that brings the sample close to the corners of a cube."""
    d = unit.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, d)))[0]
    for _ in range(ROUNDS):
        u, _, v = np.linalg.svd(np.where(unit @ turn > 0, 1.0, -1.0).T @ unit)
        turn = (u @ v).T
    return turn


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def fit_codes(sample: np.ndarray, nearest: int, recall: float = 0.98) -> CodeModel:
    """Learn rotations and the radius from a bounded sample of vectors.

    Neighbours lie closer in a larger table than in the sample, so the radius errs
    on the side of more candidates.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    turns = np.hstack([_rotation(unit - centre, seed) for seed in range(ROTATIONS)])
    model = CodeModel(centre, turns, 0)
    codes, queries = model.codes(sample), np.arange(min(len(sample), 200))
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : min(nearest, max(len(sample) - 1, 1))]
    model.radius = int(np.quantile(_distances(codes[queries][:, None], codes[best]), recall)) + 1
    return model


class SubstringIndex:
    """For each substring of the codes, the rows under each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = min(SUBSTRINGS, codes.shape[1])
        self.tables = []
        for part in np.array_split(codes, self.parts, axis=1):
            values = part.astype(np.int64) @ (256 ** np.arange(part.shape[1]))
            order = np.argsort(values, kind="stable")
            keys, starts = np.unique(values[order], return_index=True)
            self.tables.append((keys, np.append(starts, len(order)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes at most ``radius`` bits away."""
        seen = np.zeros(len(self.codes), dtype=bool)
        for part, (keys, starts, order) in zip(np.array_split(code, self.parts), self.tables):
            value = int(part.astype(np.int64) @ (256 ** np.arange(len(part))))
            close = np.bitwise_count(keys ^ value) <= radius // self.parts
            seen[order[np.repeat(close, np.diff(starts))]] = True
        rows = np.flatnonzero(seen)
        return rows[_distances(self.codes[rows], code) <= radius]


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, vector)`` of rows whose vector is neither null, empty nor zero and has only finite numbers."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_column).isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return rows.select(F.col(id_column).cast("long").alias("id"), v.alias("vector"))


_FOUND = "query_id long, vec_id long, score double"


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query about the ``nearest`` vectors of largest inner product.

    Both tables have ``id`` and ``vector``, all of one length.  A vector is no
    neighbour of the query with its own id.  Ties go to the smaller id.  A query
    with fewer neighbours within the radius gets the rest from a full scan of the
    shard, so every query gets ``nearest`` rows if there are as many vectors.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(fit_codes(np.array([r["vector"] for r in sample]), nearest))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (
        vectors.select("id", "vector", F.lit(False).alias("asks"), own(shards).alias("shard"), every(blocks).alias("block"))
        .unionByName(
            queries.select("id", "vector", F.lit(True).alias("asks"), own(blocks).alias("block"), every(shards).alias("shard"))
        )
    )

    def search(rows: pa.Table) -> pa.Table:
        model = shared.value
        ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy()
        matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        codes = model.codes(matrix)
        there, asked = np.flatnonzero(~asks), np.flatnonzero(asks)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        index = SubstringIndex(codes[there]) if len(there) else None
        for q in asked if index else []:
            near = there[index.within(codes[q], model.radius)]
            near = near[ids[near] != ids[q]]
            if len(near) < nearest:
                near = there[ids[there] != ids[q]]
            # Summed row by row, so that equal vectors have equal scores.
            scores = (matrix[near] * matrix[q]).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:nearest]
            found.append((np.full(len(best), ids[q]), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = pairs.groupBy("shard", "block").applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all embeddings."""
    vectors = materialize(usable_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding")))
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"))
