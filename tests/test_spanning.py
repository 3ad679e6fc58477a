"""Clusters at many thresholds equal plain components at each."""

import random

import pytest

from cosim.operators.spanning import clusters_at, maximum_spanning_forest
from cosim.plans import built
from tests.conftest import data_root


def clusters(labels, pairs):
    """Smallest member and size of each label's cluster, by merging sets."""
    own = {v: {v} for v in labels}
    for a, b in pairs:
        if own[a] is not own[b]:
            small, large = sorted((own[a], own[b]), key=len)
            large |= small
            for v in small:
                own[v] = large
    names = {id(members): (min(members), len(members)) for members in own.values()}
    return {v: names[id(members)] for v, members in own.items()}


@pytest.mark.parametrize("seed, kinds", [(1, 1000), (2, 4), (3, 1)])
def test_forest_connects_what_the_pairs_connect(spark, seed, kinds):
    rng = random.Random(seed)
    labels = [f"v{k:03d}" for k in range(200)]
    pairs = {tuple(sorted(rng.sample(labels[:180], 2))): rng.randrange(kinds) / kinds for _ in range(500)}
    pairs |= {(labels[0], v): 0.5 for v in labels[1:60]}
    rows = [(a, b, w) for (a, b), w in pairs.items()] + [("v001", "v199", None)]
    forest = maximum_spanning_forest(spark.createDataFrame(rows, "i string, j string, weight double"))
    thresholds = (-0.5, 0.25, 0.4999, 0.5, 0.9)
    table = spark.createDataFrame([(v,) for v in labels], "label string")
    got = {(r.t, r.label): (r.cluster, r.size) for r in clusters_at(forest, table, thresholds).collect()}
    assert forest.count() == 200 - len({c for c, _ in clusters(labels, pairs).values()})
    for t in thresholds:
        want = clusters(labels, [pair for pair, w in pairs.items() if w > t])
        assert {v: got[t, v] for v in labels} == want
    assert len(got) == len(labels) * len(thresholds)


def test_no_pairs(spark):
    forest = maximum_spanning_forest(spark.createDataFrame([], "i string, j string, weight double"))
    got = clusters_at(forest, spark.createDataFrame([("a",)], "label string"), (0.5,))
    assert [tuple(r) for r in got.collect()] == [(0.5, "a", "a", 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_of_the_built_graph(spark, scale):
    data = f"{data_root()}/{scale}"
    got = {}
    for r in built.clusters_by_threshold(spark, data).collect():
        got.setdefault(r.t, {})[r.label] = (r.cluster, r.size)
    pairs = [(r.label_i, r.label_j, r.similarity) for r in built.capped_scores(spark, data).collect()]
    assert list(sorted(got)) == [0.101, 0.201, 0.301, 0.401, 0.501, 0.601, 0.701, 0.801, 0.901]
    for t, own in got.items():
        assert own == clusters(own, [(a, b) for a, b, s in pairs if s is not None and s > t])
    assert len({len(own) for own in got.values()}) == 1
