"""Passages of test questions and answers within documents.

Texts are compared as lower-case words of letters, digits and non-ASCII characters.
Every ``window`` neighbouring words of a benchmark item are a pattern, and one
Aho-Corasick automaton of all patterns reads each document once.  Places found in the
normalised words are mapped back to the text as it was written.

The automaton goes to every task, so its size is bounded: items are dealt to as many
automata as ``limit`` bytes of patterns need, and the documents are read once by each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.llm.groups import keep_batches_small
from cosim.session import materialize
from cosim.sources.tables import read_table

WINDOW = 10
# Bytes of patterns that one automaton holds; it takes about 30 times as much memory.
LIMIT = 8 << 20

# A-Z become a-z, and ASCII characters other than letters and digits become spaces.
# Bytes of non-ASCII characters stay, so whole UTF-8 texts are normalised in one pass.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

PLACES = ("first_word", "last_word", "start", "end")
FOUND = f"array<struct<{', '.join(f'{name}: bigint' for name in PLACES)}, item: string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, texts = [], []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            words = words_of(text or b"")
            size = min(len(words), batch.column(2)[0].as_py())
            for k in range(len(words) - size + 1 if words else 0):
                items.append(item)
                texts.append(b" ".join(words[k : k + size]))
        yield pa.RecordBatch.from_pydict({"item": pa.array(items, pa.string()), "pattern": pa.array(texts, pa.binary())})


def benchmark_patterns(benchmark: DataFrame, window: int = WINDOW, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct ``(item, pattern)``; an item of fewer words is one pattern, one without words has none."""
    rows = benchmark.select(F.col(key).cast("string"), F.col(text).cast("string"), F.lit(window))
    return rows.mapInArrow(_patterns, "item string, pattern binary").where("item is not null").distinct()


def automaton(patterns: list[tuple[str, bytes]]) -> ahocorasick.Automaton:
    """Patterns between spaces, each with its number of words and its items.

    Bytes are read as characters 0 to 255, so no text has to be decoded.
    """
    items: dict[bytes, list[str]] = {}
    for item, pattern in patterns:
        items.setdefault(pattern, []).append(item)
    machine = ahocorasick.Automaton()
    for pattern, owners in items.items():
        machine.add_word(f" {pattern.decode('latin-1')} ", (pattern.count(b" ") + 1, sorted(owners)))
    machine.make_automaton()
    return machine


def _places(text: bytes, words: list[bytes], matches: list[tuple[int, tuple[int, list[str]]]]) -> list[dict]:
    """Stretches of overlapping matches of one item, as characters of ``text``."""
    # Number of the last word of a match, from the place of the space behind it.
    behind = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(behind, [space for space, _ in matches])
    stretches: dict[str, list[list[int]]] = {}
    for end, (_, (size, owners)) in zip(last.tolist(), matches):
        for item in owners:
            own = stretches.setdefault(item, [])
            if own and end - size + 1 <= own[-1][1] + 1:
                own[-1][0] = min(own[-1][0], end - size + 1)
                own[-1][1] = end
            else:
                own.append([end - size + 1, end])
    normal = np.frombuffer(text.translate(NORMAL), dtype=np.uint8) != 32
    edges = np.diff(np.concatenate([[False], normal, [False]]).astype(np.int8))
    opens, closes = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    characters = np.append(0, np.cumsum(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))
    return [
        {"first_word": first, "last_word": final, "start": int(characters[opens[first]]),
         "end": int(characters[closes[final]]), "item": item}
        for item, own in stretches.items() for first, final in own
    ]


class _Scan:
    """Reads documents with an automaton that each Python worker builds once."""

    machines: dict[str, ahocorasick.Automaton] = {}

    def __init__(self, name: str, patterns):
        self.name, self.patterns = name, patterns

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if self.name not in self.machines:
            self.machines.clear()
            self.machines[self.name] = automaton(self.patterns.value)
        machine = self.machines[self.name]
        kind = pa.list_(pa.struct([*((name, pa.int64()) for name in PLACES), ("item", pa.string())]))
        for batch in batches:
            counts, found = [], []
            for text, before in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found").to_pylist()):
                words = words_of(text or b"")
                normal = f" {b' '.join(words).decode('latin-1')} "
                matches = list(machine.iter(normal)) if len(machine) else []
                counts.append(len(words))
                found.append(before + _places(text, words, matches) if matches else before)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "text": batch.column("text"),
                "n_words": pa.array(counts, pa.int64()), "found": pa.array(found, kind),
            })


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", limit: int = LIMIT,
) -> DataFrame:
    """``(key, text, n_words, found)`` for every row of ``docs``.

    ``found`` lists every stretch in which ``window`` neighbouring words of an item occur,
    or all words of a shorter item: ``first_word`` and ``last_word`` (numbers from 0),
    ``start`` and ``end`` (characters of the text from 0, end exclusive) and the ``item``.
    Occurrences of an item that overlap or follow one another are one stretch.

    Null, empty and wordless texts find nothing and are found nowhere.  Items that share
    a key count as one, items with a null key are left out.  Repeated rows of ``docs``
    stay, each on its own.  Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    size = F.octet_length("pattern")
    patterns = materialize(benchmark_patterns(benchmark, window, item, item_text))
    total = patterns.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = 1 + total // limit
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast(FOUND).alias("found"))
    for part in range(parts):
        own = patterns.where(F.pmod(F.xxhash64("item", "pattern"), F.lit(parts)) == part)
        held = spark.sparkContext.broadcast([(r["item"], bytes(r["pattern"])) for r in own.collect()])
        if part:
            rows = materialize(rows)  # so that one task never holds two automata
        rows = rows.mapInArrow(_Scan(uuid.uuid4().hex, held), rows.schema)
    return rows.withColumnsRenamed({"key": key, "text": text})


def covered_words(found: Column) -> Column:
    """How many words lie in at least one of the stretches."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("reach"))
    return F.aggregate(
        F.array_sort(found), zero,
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["last_word"] - F.greatest(seen["reach"], s["first_word"] - 1))).alias("n"),
            F.greatest(seen["reach"], s["last_word"]).alias("reach"),
        ),
        lambda seen: seen["n"],
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words stand in passages of the benchmark, and of which items."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, data_dir, "benchmark", "item_id", "text"))
    items = F.array_sort(F.array_distinct("found.item"))
    return found.select("doc_id", "n_words", covered_words(F.col("found")).alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
