"""Words and word shingles of Arrow text batches as 64-bit hashes.

Whole batches are hashed with a handful of numpy passes over their UTF-8 bytes,
so no Python code runs per word.  A word is a run of bytes other than ASCII
white space; A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]  # A-Z hash as a-z
    return values


_VALUES = _byte_values()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a fixed bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, byte offsets, bytes)`` of runs of whole texts of about half a megabyte.

    Null texts have no bytes.
    """
    texts = pa.array(texts, type=pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
    texts = texts.fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def word_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, start, end)`` byte positions of every word of a chunk."""
    word = ~_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = word
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens = word & ~before[:-1]
    opens[cuts] = word[cuts]
    closes = np.ones(len(data), dtype=bool)
    closes[:-1] = ~word[1:]
    closes[cuts - 1] = True
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes & word) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return rows, starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word, wherever it stands."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def run_hashes(hashes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each run of ``size`` words from word ``first`` on, wherever it stands."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[first + size] - sums[first]) * _powers(_INVERSE, len(hashes) + 1)[first] + size.astype(np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bounds, hashes)``: the distinct shingles of each text.

    ``hashes[bounds[i]:bounds[i + 1]]`` belong to row ``first + i``, ascending.
    A text of fewer than ``width`` words is one shingle, a text without words none.
    """
    for first, offsets, data in text_chunks(texts):
        n = len(offsets) - 1
        rows, starts, ends = word_bounds(offsets, data)
        if len(rows) == 0:
            yield first, np.zeros(n + 1, dtype=np.int64), np.zeros(0, dtype=np.uint64)
            continue
        hashes = word_hashes(data, starts, ends)
        counts = np.bincount(rows, minlength=n)
        word_from = np.concatenate(([0], np.cumsum(counts)))
        place = np.arange(len(rows)) - word_from[rows]
        size = np.minimum(counts, width)[rows]
        heads = np.flatnonzero(place + size <= counts[rows])
        joined = size[heads].astype(np.uint64)
        for k in range(width):
            there = k < size[heads]
            word = np.where(there, hashes[np.minimum(heads + k, len(hashes) - 1)], np.uint64(0))
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + word)
        owner = rows[heads]
        order = np.lexsort((joined, owner))
        owner, joined = owner[order], joined[order]
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (joined[1:] != joined[:-1])
        owner, joined = owner[new], joined[new]
        yield first, np.searchsorted(owner, np.arange(n + 1)), joined
