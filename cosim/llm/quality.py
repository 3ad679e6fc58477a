"""Quality of texts from document statistics.

Random Fourier features approximate a Gaussian kernel over simple statistics of a
text.  Ridge regression on them needs only sums over rows, which every partition
adds up for itself.  Isotonic regression turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.llm.shingles import text_chunks, word_bounds, word_hashes
from cosim.session import fresh_dir
from cosim.sources.tables import read_table

FEATURES = 256
RIDGE = 1e-2
SUMMING_TASKS = 16
BINS = 1_000

_CLASSES = np.zeros(256, dtype=np.int64)
for _k, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"#$%&*", b"\n", b" ", range(128, 256)), 1
):
    _CLASSES[list(_bytes)] = _k
STATISTICS = 12 + 6


def statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices with one row of ``STATISTICS`` numbers for each text, in order.

    Shares of character classes, text and word length, variety of words, and how
    much the most common word and repeated neighbours take up.  Texts without
    words have zeros for all that concerns words.
    """
    for _, offsets, data in text_chunks(texts):
        n = len(offsets) - 1
        size = np.diff(offsets)
        owner = np.repeat(np.arange(n), size)
        classes = np.bincount(owner * 12 + _CLASSES[data], minlength=12 * n).reshape(n, 12) / np.maximum(size, 1)[:, None]
        rows, starts, ends = word_bounds(offsets, data)
        words = np.maximum(np.bincount(rows, minlength=n), 1)
        hashes = word_hashes(data, starts, ends) if len(rows) else np.zeros(0, np.uint64)
        length = np.bincount(rows, ends - starts, minlength=n) / words
        spread = np.sqrt(np.maximum(np.bincount(rows, (ends - starts) ** 2.0, minlength=n) / words - length**2, 0))
        order = np.lexsort((hashes, rows))
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[order][1:] != rows[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
        heads = np.flatnonzero(new)
        top = np.zeros(n)
        np.maximum.at(top, rows[order][heads], np.diff(np.append(heads, len(rows))))
        distinct = np.bincount(rows[order][heads], minlength=n)
        twice = np.bincount(rows[1:][(rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])], minlength=n)
        yield np.column_stack(
            [classes, np.log1p(size), length, spread, distinct / words**0.8, top / words, twice / words]
        )


def text_statistics(documents: DataFrame) -> DataFrame:
    """``(doc_id, x)`` for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in statistics(batch.column("text")):
                flat = pa.array(x.astype(np.float32).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * STATISTICS, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(x)), lists], ["doc_id", "x"])
                at += len(x)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(measure, "doc_id long, x array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS).astype(np.float64)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # probability for each of BINS equal ranges of raw scores

    def features(self, x: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate the kernel, and a constant."""
        rng = np.random.default_rng(5)
        turn = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS / 2)
        z = np.cos(np.clip((x - self.centre) / self.scale, -8, 8) @ turn + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([z * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.clip((self.features(x) @ self.weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)


def _summed(rows: DataFrame, sums) -> np.ndarray:
    """Sum of ``sums(x, y)`` over all rows: one array from each of a fixed number of tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(_matrix(batch.column("x")), batch.column("y").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64).tobytes()], pa.binary())], ["sums"])

    parts = rows.select("x", "y").repartition(SUMMING_TASKS).mapInArrow(add, "sums binary").collect()
    return sum(np.frombuffer(r["sums"]) for r in parts)


def _isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Rising probabilities that fit the counts best; empty bins lie between their neighbours."""
    known = np.flatnonzero(total)
    blocks: list[list[float]] = []
    for good, n in zip(positive[known], total[known]):
        blocks.append([good, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good, n, bins = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good, blocks[-1][1] + n, blocks[-1][2] + bins]
    rates = np.concatenate([np.full(int(bins), good / n) for good, n, bins in blocks])
    return np.interp(np.arange(len(total)), known, rates)


def fit_quality(rows: DataFrame) -> QualityModel | None:
    """Fit to ``(x, y)`` rows, ``y`` 0 or 1; None without rows.  Both classes weigh the same in the regression."""
    moments = _summed(rows, lambda x, y: np.concatenate([[len(y), y.sum()], x.sum(axis=0), (x**2).sum(axis=0)]))
    if np.ndim(moments) == 0:
        return None
    n, good = moments[:2]
    centre = moments[2 : 2 + STATISTICS] / n
    scale = np.sqrt(np.maximum(moments[2 + STATISTICS :] / n - centre**2, 0)) + 1e-6
    model = QualityModel(centre, scale, np.zeros(FEATURES + 1), np.zeros(BINS))
    weigh = np.array([n / 2 / max(n - good, 1), n / 2 / max(good, 1)])

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        weighted = z * weigh[y.astype(int)][:, None]
        return np.column_stack([weighted.T @ z, weighted.T @ y]).ravel()

    sums = _summed(rows, normal).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:, -1])
    counts = _summed(
        rows, lambda x, y: np.concatenate([np.bincount(model.bins(x), y, BINS), np.bincount(model.bins(x), minlength=BINS)])
    )
    model.steps = np.clip(_isotonic(counts[:BINS], counts[BINS:]), 0, 1)
    return model


def score_quality(measured: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, score)`` for every row of ``text_statistics``; 0.5 without a model."""
    if model is None:
        return measured.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.steps[model.bins(_matrix(batch.column("x")))] if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from training."""
    folder = fresh_dir(spark, "text-statistics")
    text_statistics(read_table(spark, data_dir, "documents", "doc_id", "text")).write.parquet(folder)
    measured = spark.read.parquet(folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality").where("quality in (0, 1)").where(~held_out)
    rows = measured.join(labels, "doc_id").select("x", F.col("quality").cast("double").alias("y"))
    scored = score_quality(measured, fit_quality(rows))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
