"""Stretches of words that repeat with a fixed period, and texts without them.

A run is a longest stretch in which words ``period`` places apart are equal, with
at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words.  Any run of period ``q``
holds three neighbouring places of the grid ``0, q, 2q, ...`` with equal words, so
only those are looked at.  How far such a place and the next agree in both
directions is asked of a grammar that recompression builds: it names repetitions of
one symbol (blocks) and pairs of neighbours in turn until one symbol is left.  A
comparison climbs the levels while the two places are parsed alike and descends to
the first difference, so it takes time logarithmic in the length of the text.

Documents are independent of each other: there is no shuffle, and memory grows with
the longest text, not with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosim.llm.groups import keep_batches_small

MIN_WORDS = 24
MIN_PERIODS = 3
# Texts worked on together, and comparisons held at a time.
CHUNK_BYTES = 4 << 20
COMPARISONS = 4_000_000

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


class Grammar:
    """Levels of a recompressed string whose first and last symbols occur once.

    ``names[k]`` are the symbols of level ``k``; ``starts[k][p]`` is where phrase
    ``p`` begins in level ``k`` and ``phrase[k][i]`` the phrase that holds place
    ``i``.  Phrase ``p`` is symbol ``p`` of level ``k + 1``.
    """

    def __init__(self, text: np.ndarray):
        self.names = [text]
        self.starts: list[np.ndarray] = []
        self.phrase: list[np.ndarray] = []
        self.is_block: list[bool] = []
        self.unused = int(text.max()) + 1
        draw = np.random.default_rng(5)
        while len(self.names[-1]) > 1:
            self._name_blocks()
            self._name_pairs(int(draw.integers(1, 1 << 62)) | 1)

    def _name_blocks(self) -> None:
        text = self.names[-1]
        first = np.append(True, text[1:] != text[:-1])
        if first.all():
            return
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(text)))
        self._add_level(first, starts, sizes > 1, text[starts] * (sizes.max() + 1) + sizes, True)

    def _name_pairs(self, factor: int) -> None:
        text = self.names[-1]
        left = ((text + 1).astype(np.uint64) * np.uint64(factor)) >> np.uint64(63) == 0
        opens = np.append(left[:-1] & ~left[1:], False)
        if not opens.any():
            return
        first = np.append(True, ~opens[:-1])
        starts = np.flatnonzero(first)
        right = text[np.minimum(starts + 1, len(text) - 1)]
        self._add_level(first, starts, opens[starts], text[starts] * self.unused + right, False)

    def _add_level(self, first, starts, renamed, keys, is_block) -> None:
        names = self.names[-1][starts]
        distinct, position = np.unique(keys[renamed], return_inverse=True)
        names[renamed] = self.unused + position
        self.unused += len(distinct)
        self.starts.append(starts)
        self.phrase.append(np.cumsum(first) - 1)
        self.is_block.append(is_block)
        self.names.append(names)

    def reversed(self) -> Grammar:
        """The same grammar for the string read backwards."""
        mirror = object.__new__(Grammar)
        mirror.names = [names[::-1] for names in self.names]
        mirror.is_block = self.is_block
        mirror.starts = [
            (len(phrase) - np.append(starts[1:], len(phrase)))[::-1] for starts, phrase in zip(self.starts, self.phrase)
        ]
        mirror.phrase = [len(starts) - 1 - phrase[::-1] for starts, phrase in zip(self.starts, self.phrase)]
        return mirror

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a[i]`` on equal those from ``b[i]`` on (``a[i] != b[i]``)."""
        x, y = a.copy(), b.copy()
        climbing = np.arange(len(x))
        differs: list[np.ndarray] = []
        for names, starts, phrase in zip(self.names, self.starts, self.phrase):
            ends = np.append(starts[1:], len(phrase))
            found = []
            within = climbing
            while len(within):
                px, py = phrase[x[within]], phrase[y[within]]
                cut = (starts[px] != x[within]) | (starts[py] != y[within])
                within, px, py = within[cut], px[cut], py[cut]
                same = names[x[within]] == names[y[within]]
                found.append(within[~same])
                within = within[same]
                step = np.minimum(ends[px[same]] - x[within], ends[py[same]] - y[within])
                x[within] += step
                y[within] += step
            differs.append(np.concatenate(found) if found else climbing[:0])
            climbing = np.setdiff1d(climbing, differs[-1], assume_unique=True)
            x[climbing], y[climbing] = phrase[x[climbing]], phrase[y[climbing]]
        falling = climbing
        for k in range(len(self.starts) - 1, -1, -1):
            if len(falling):
                starts, names = self.starts[k], self.names[k]
                ends = np.append(starts[1:], len(self.phrase[k]))
                px, py = x[falling], y[falling]
                x[falling], y[falling] = starts[px], starts[py]
                step = np.minimum(ends[px] - starts[px], ends[py] - starts[py]) if self.is_block[k] else 1
                step = np.where(names[x[falling]] == names[y[falling]], step, 0)
                x[falling] += step
                y[falling] += step
            falling = np.concatenate([falling, differs[k]])
        return x - a


def _candidates(text: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places, periods)`` that hold every run; the longest documents come first."""
    ends = np.cumsum(sizes + 1)
    held, count = [], 0
    for period in range(1, int(sizes[0]) // MIN_PERIODS + 1):
        fit = int(np.searchsorted(-sizes, -max(MIN_WORDS, MIN_PERIODS * period), side="right"))
        if fit == 0:
            break
        grid = text[: ends[fit - 1] + 1 : period]
        at = np.flatnonzero((grid[:-2] == grid[1:-1]) & (grid[1:-1] == grid[2:])) * period
        for part in {period // 2, period // 3, period * 3 // 4, 1} - {0}:
            at = at[text[at + part] == text[at + period + part]]
        if len(at):
            held.append((at, np.full(len(at), period)))
            count += len(at)
        if count > COMPARISONS:
            yield tuple(np.concatenate(side) for side in zip(*held))
            held, count = [], 0
    if held:
        yield tuple(np.concatenate(side) for side in zip(*held))


def runs_of(documents: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of word numbers its runs as rows ``start, length, period`` in that order."""
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    sizes = np.array([len(documents[i]) for i in order], dtype=np.int64)
    none = np.empty((0, 3), dtype=np.int64)
    result = [none] * len(documents)
    if not len(sizes) or sizes[0] < MIN_WORDS:
        return result
    # A mark that occurs once stands before, between and after the documents.
    mark = max(int(d.max()) for d in documents if len(d)) + 1
    parts = [np.array([mark])]
    for k, i in enumerate(order):
        parts += [documents[i], np.array([mark + k + 1])]
    text = np.concatenate(parts).astype(np.int64)
    begins = np.append(0, np.cumsum(sizes + 1)) + 1
    found = [np.empty((0, 4), dtype=np.int64)]
    for at, period in _candidates(text, sizes):
        owner = np.searchsorted(begins, at, side="right") - 1
        used = np.zeros(len(sizes), dtype=bool)
        used[owner] = True
        taken = np.append(True, np.repeat(used, sizes + 1))
        moved = np.cumsum(taken) - 1
        grammar = Grammar(text[taken])
        here, last = moved[at], moved[-1]
        ahead = grammar.common(here, here + period)
        behind = grammar.reversed().common(last + 1 - here, last + 1 - here - period)
        start, length = at - behind - begins[owner], ahead + behind + period
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([owner, start, length, period], axis=1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort(rows.T[::-1])]
    # A multiple of a run's period finds the same stretch again.
    new = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[: len(rows)]
    rows = rows[new]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    cuts = np.searchsorted(rows[:, 0], np.arange(len(sizes) + 1))
    for k, i in enumerate(order):
        result[i] = rows[cuts[k] : cuts[k + 1], 1:]
    return result


def _kept(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        texts = batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
        for chunk in _chunks(texts):
            words = [text.split() for text in chunk]  # bytes are split at ASCII white space only
            counts = np.array([len(w) for w in words])
            names = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode().indices.to_numpy()
            runs = runs_of(np.split(names, np.cumsum(counts)[:-1]))
            ends = np.cumsum([0] + [len(r) for r in runs])
            flat = np.concatenate(runs)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], RUN.names)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0).slice(done, len(chunk)),
                "n_words": pa.array(counts, pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                "collapsed": pa.array([b" ".join(_kept(w, r)) for w, r in zip(words, runs)], pa.binary()).cast(pa.string()),
            })
            done += len(chunk)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` in words by
    start, then period.  ``collapsed`` is the text with one space between words and
    without the words that a run repeats: of each run its first period stays.  Words are
    separated by ASCII white space and compared exactly.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Repeated rows and rows with a null or repeated key are each handled on their own.
    Other columns are ignored, whatever their names.
    """
    keep_batches_small(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([
        T.StructField("key", rows.schema["key"].dataType),
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType()),
    ])
    return rows.mapInArrow(_scan, schema).withColumnRenamed("key", key)
