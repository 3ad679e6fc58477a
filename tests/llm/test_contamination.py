"""Benchmark passages in documents against a comparison of all windows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cosim.llm.contamination import benchmark_passages, covered_words

DOCS, ITEMS = "doc_id long, text string, found string", "item_id long, text string, key string"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def compare_all(text, items, window):
    """Word numbers in any window of an item, and those items."""
    own, hit, owners = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        windows = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if other else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                owners.add(str(item))
    return len(own), len(hit), owners


@pytest.mark.parametrize("limit", [1 << 20, 300])
def test_passages_equal_a_comparison_of_all_windows(spark, limit):
    rng = random.Random(4)
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(["a", "B", "é", "c3", "Ä", "dd"]) for _ in range(n))
    items = [(k, text(rng.randrange(9))) for k in range(30)] + [(3, text(6)), (40, None), (41, ""), (42, "?!"), (None, "a a a")]
    docs = [(k, text(rng.randrange(60))) for k in range(80)] + [(80, None), (81, ""), (82, "..."), (0, "B a"), (None, "a b")]
    found = benchmark_passages(
        spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame([(*i, "x") for i in items], ITEMS),
        window=4, limit=limit,
    ).withColumn("hit", covered_words(F.col("found")))
    got = sorted((r.doc_id or -1, r.n_words, r.hit, sorted({f.item for f in r.found})) for r in found.collect())
    known = [i for i in items if i[0] is not None]
    want = [(d or -1, *compare_all(t, known, 4)) for d, t in docs]
    assert got == sorted((d, n, hit, sorted(owners)) for d, n, hit, owners in want)


def test_places_are_those_of_the_text_as_written(spark):
    items = spark.createDataFrame([(7, "wer sagt das?", "x")], ITEMS)
    docs = spark.createDataFrame([(1, "Ünd so: Wer, sagt DAS! nun?", "x")], DOCS)
    row = benchmark_passages(docs, items, window=2).first()
    assert [(row.text[f.start : f.end], f.first_word, f.last_word) for f in row.found] == [("Wer, sagt DAS", 2, 4)]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", "x")], DOCS), spark.createDataFrame([], ITEMS)
    assert [r.found for r in benchmark_passages(docs, none).collect()] == [[]]
    assert benchmark_passages(docs.limit(0), none).collect() == []
