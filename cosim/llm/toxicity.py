"""Toxicity of texts by compression distance.

Two zstandard dictionaries are made from labelled text: one from what ordinary
texts often say, one from words and parts of words that only toxic texts use.
Each word of a text, with its word ends, is a window.  It is compressed with both dictionaries; text that
a dictionary knows shrinks to a few bytes.  How short a window of a given length
has to become under the toxic dictionary to count as toxic is calibrated on the
labelled texts.

zstandard counts whole bytes and looks for matches of several bytes, too coarse
for single words, so every character is widened to four bytes first.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.llm.groups import keep_batches_small, releasing
from cosim.sources.tables import read_table

WORD = re.compile(r"\w+")
LEVEL = 9
GRAM = 5
CHANCE = 0.1
ORDINARY_CHARS = 14_000
LONGEST_WINDOW = 24
KNOWN_WORDS = 200_000


def _windows(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def _widen(text: str) -> bytes:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32).tobytes()


def _compressor(text: str) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(_widen(text), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


@dataclass
class ToxicityModel:
    """Two dictionaries and the log-odds of each (window length, compressed length)."""

    ordinary: str
    toxic: str
    odds: dict[tuple[int, int], float] = field(default_factory=dict)

    def measure(self):
        """A function from a word to its cell, or None where ordinary text explains it as well."""
        ordinary, toxic, known = _compressor(self.ordinary), _compressor(self.toxic), {}

        def cell(word: str) -> tuple[int, int] | None:
            if word not in known:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                window = _widen(f" {word} ")
                short = len(toxic.compress(window))
                known[word] = (
                    (min(len(window) // 4, LONGEST_WINDOW), short) if short < len(ordinary.compress(window)) else None
                )
            return known[word]

        return cell

    def scorer(self):
        """A function from a text to its score from 0 to 1."""
        cell = self.measure()

        def score(text: str | None) -> float:
            best = max((self.odds.get(cell(w), -9.0) for w in _windows(text)), default=-9.0)
            return float(1 / (1 + np.exp(1.5 - best)))

        return score


def _toxic_passages(toxic: Counter, ordinary: Counter, n_toxic: int, n_ordinary: int) -> Counter:
    """Words that toxic texts use and ordinary ones don't, and such parts of other words, by their use."""
    telling = lambda n, other: n >= 3 and n * n_ordinary > 30 * n_toxic * (other + 0.5)
    # Among many rare words some fall into toxic texts only, by chance.  A word has
    # to do so more often than any of them would.
    n_uses = max(toxic.total(), 1)
    least_uses = np.log(len(toxic) / CHANCE + 1) / np.log((n_uses + ordinary.total() + 1) / n_uses)
    grams = [Counter(), Counter()]
    for side, words in enumerate((ordinary, toxic)):
        for word, n in words.items():
            text = f" {word} "
            for i in range(max(1, len(text) - GRAM + 1)):
                grams[side][text[i : i + GRAM]] += n
    own = {g for g, n in grams[1].items() if telling(n, grams[0][g])}
    passages: Counter = Counter()
    for word, n in toxic.items():
        text = f" {word} "
        if n >= least_uses and telling(n, ordinary[word]):
            # Whole, as its letter runs can be common in other words.
            passages[text] += n
            continue
        covered = [False] * len(text)
        for i in range(max(1, len(text) - GRAM + 1)):
            if text[i : i + GRAM] in own:
                covered[i : i + GRAM] = [True] * len(text[i : i + GRAM])
        part = "".join(c if kept else "\0" for c, kept in zip(text, covered))
        passages.update({p: n for p in part.split("\0") if p})
    return passages


def fit_toxicity(labelled: list[tuple[str | None, int]]) -> ToxicityModel:
    """Make both dictionaries from ``(text, label)`` rows and calibrate the thresholds.

    Repeated texts count once.  Without texts of both kinds every text scores near 0.
    """
    texts = dict(labelled)
    uses, total = [Counter(), Counter()], [0, 0]
    for text, label in texts.items():
        uses[label].update(_windows(text))
        total[label] += 1
    # Ties by spelling: the order of sets differs from one Python process to the next.
    ordinary = " ".join(sorted(uses[0], key=lambda w: (-uses[0][w], w)))[:ORDINARY_CHARS] or " "
    passages = _toxic_passages(uses[1], uses[0], max(total[1], 1), max(total[0], 1))
    # Later dictionary content is cheaper to refer to, so the most used comes last.
    toxic = "|".join(sorted(passages, key=lambda p: (passages[p], p))) or "|"
    model = ToxicityModel(ordinary, toxic)
    if min(total) == 0:
        return model
    cell, seen = model.measure(), [Counter(), Counter()]
    for text, label in texts.items():
        seen[label].update({cell(w) for w in _windows(text)} - {None})
    model.odds = {
        c: float(np.log((n / total[1]) / ((seen[0][c] + 0.2) / total[0]))) for c, n in seen[1].items() if n >= 3
    }
    return model


def fit_on_sample(documents: DataFrame, labels: DataFrame, most: int = 2_000) -> ToxicityModel:
    """Fit on up to ``most`` labelled documents of each class, chosen by a hash of ``doc_id``.

    The bound keeps the fit, which is one task, the same size for any corpus.  Only the
    model reaches the driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    chosen = known.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).unionByName(
        known.where("label = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: (r["doc_id"], r["text"] or ""))
        model = fit_toxicity([(r["text"], r["label"]) for r in sample])
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    fitted = rows.repartition(1).mapInArrow(lambda batches: releasing(fit(batches)), "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else fit_toxicity([])


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Score of the column ``text`` from 0 to 1; a null or empty text scores as one without toxic windows."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype="float64")

    return score(F.col("text").cast("string"))


def keep_ordinary(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, most: int = 2_000) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; all columns stay as they are."""
    model = fit_on_sample(documents, labels, most)
    return documents.where(toxicity(documents.sparkSession, model) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training."""
    keep_batches_small(spark)
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out)
    scored = documents.withColumn("score", toxicity(spark, fit_on_sample(documents, labels)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
