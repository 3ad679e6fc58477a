"""Connected components agree with union-find, converge fast and resume."""

import random

import pytest

from cosim.operators import components


def union_find(n, pairs):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in range(n) if find(u) == find(v)) for v in range(n)}


def run(spark, tmp_path, n, pairs, **kw):
    verts = spark.createDataFrame([(v,) for v in range(n)], "id bigint")
    p = spark.createDataFrame(pairs or [(0, 0)], "i bigint, j bigint")
    comp = components.connected_components(verts, p, str(tmp_path / "state"), **kw)
    return {r["id"]: r["component"] for r in comp.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_union_find(spark, tmp_path, seed):
    rng = random.Random(seed)
    n = 300
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(220)]
    assert run(spark, tmp_path, n, pairs) == union_find(n, pairs)


def test_long_path_is_one_component_in_few_rounds(spark, tmp_path):
    n = 1000
    order = list(range(n))
    random.Random(5).shuffle(order)
    pairs = list(zip(order, order[1:]))
    got = run(spark, tmp_path, n, pairs)
    assert set(got.values()) == {0}
    rounds = components.last_saved_round(spark, str(tmp_path / "state"))
    assert rounds < 40


def test_fails_when_it_cannot_converge(spark, tmp_path):
    pairs = [(k, k + 1) for k in range(200)]
    with pytest.raises(components.NotConverged):
        run(spark, tmp_path, 201, pairs, max_rounds=1)


def test_resume_reaches_the_same_clusters(spark, tmp_path):
    rng = random.Random(9)
    n = 400
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(350)]
    verts = spark.createDataFrame([(v,) for v in range(n)], "id bigint")
    p = spark.createDataFrame(pairs, "i bigint, j bigint")
    state = str(tmp_path / "resume")
    with pytest.raises(InterruptedError):
        components.connected_components(verts, p, state, stop_after=1).count()
    assert components.last_saved_round(spark, state) == 1
    resumed = components.connected_components(verts, p, state)
    assert {r["id"]: r["component"] for r in resumed.collect()} == union_find(n, pairs)


def test_string_keys(spark, tmp_path):
    verts = spark.createDataFrame([(v,) for v in "abcdef"], "id string")
    p = spark.createDataFrame([("b", "e"), ("e", "f"), ("c", "d")], "i string, j string")
    comp = components.connected_components(verts, p, str(tmp_path / "s"))
    assert {r["id"]: r["component"] for r in comp.collect()} == {
        "a": "a", "b": "b", "e": "b", "f": "b", "c": "c", "d": "c"}
