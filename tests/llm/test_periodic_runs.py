"""Runs of repeated words against a search of every period."""

import random

import numpy as np

from cosim.llm.periodic_runs import periodic_runs, runs_of


def every_period(words):
    """All runs by comparing each word with the one a period further, for every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(24, 3 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(6)):
        unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 90)]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(150):
        documents = [repetitive(rng) for _ in range(rng.randrange(1, 8))]
        got = runs_of([np.array(d, dtype=np.int64) for d in documents])
        assert [[tuple(r) for r in g.tolist()] for g in got] == [every_period(d) for d in documents]


def test_long_text_of_one_word_is_one_run():
    assert runs_of([np.zeros(50_000, dtype=np.int64)])[0].tolist() == [[0, 50_000, 1]]


def test_first_period_of_a_run_stays(spark):
    unit = "a b\tc "
    rows = [
        (1, "x " + unit * 10 + "y", 5), (1, "x " + unit * 10 + "y", 5), (None, unit * 8, 5), (2, unit * 7, 5),
        (3, None, 5), (4, "", 5), (5, " \n ", 5), (6, "A a " * 12, 5), (7, "\u00a0 " * 24, 5),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {
        (1, 32, ((1, 30, 3),), "x a b c y"), (None, 24, ((0, 24, 3),), "a b c"), (2, 21, (), " ".join("abc" * 7)),
        (3, 0, (), ""), (4, 0, (), ""), (5, 0, (), ""), (6, 24, ((0, 24, 2),), "A a"), (7, 24, ((0, 24, 1),), "\u00a0"),
    }
    assert periodic_runs(docs).count() == len(rows)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
