"""Small graphs whose scores were derived by hand."""

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from cosim.operators import build, components, export, similarity
from cosim.operators.numbering import dense_ids
from cosim.plans.built import label_graph, score_counts
from cosim.plans.scoring import score_graph

LINKS = "ab ac ad ae bf bg cf cg df dg eg".split()


def seven(spark):
    rows = [(a, b, 1) for a, b in LINKS] + [(b, a, 1) for a, b in LINKS]
    return spark.createDataFrame(rows, "context string, focus string, count bigint")


def scores_of(df):
    return {(r["i"], r["j"]): (r["similarity"], r["error"]) for r in df.collect()}


def near(value, expected):
    return value == pytest.approx(float(expected), abs=1e-12)


def check(scored, expected):
    got = scores_of(scored.scores())
    assert set(got) == set(expected)
    for pair, (sim, err) in expected.items():
        assert near(got[pair][0], sim), (pair, got[pair], sim)
        assert near(got[pair][1], err), (pair, got[pair], err)


def clusters(spark, ids, scored, tmp_path):
    kind = "bigint" if isinstance(list(ids)[0], int) else "string"
    verts = spark.createDataFrame([(v,) for v in ids], f"id {kind}")
    comp = components.connected_components(verts, scored.terms.select("i", "j"), str(tmp_path / "cc"))
    groups = {}
    for r in comp.collect():
        groups.setdefault(r["component"], set()).add(r["id"])
    return sorted(map(frozenset, groups.values()), key=min)


def test_seven_vertex_graph(spark):
    vertices, edges = label_graph(seven(spark))
    w = {r["id"]: r["weight"] for r in vertices.collect()}
    assert near(w["a"], Fr(2, 11)) and near(w["b"], Fr(3, 22)) and near(w["e"], Fr(1, 11))
    out = {(r["src"], r["dst"]): r["weight"] for r in edges.collect()}
    assert near(out[("a", "b")], Fr(1, 4)) and near(out[("e", "g")], Fr(1, 2))


def test_seven_cap_100(spark, tmp_path):
    scored = score_counts(seven(spark), 100)
    one, three4, two3 = 1, Fr(3, 4), Fr(2, 3)
    check(scored, {("a", "g"): (one, 0), ("b", "c"): (one, 0), ("b", "d"): (one, 0), ("c", "d"): (one, 0),
                   ("a", "f"): (three4, 0), ("f", "g"): (three4, 0),
                   ("b", "e"): (two3, 0), ("c", "e"): (two3, 0), ("d", "e"): (two3, 0)})
    assert clusters(spark, "abcdefg", scored, tmp_path) == [set("afg"), set("bcde")]


def test_seven_cap_2_ties_to_smaller_source(spark, tmp_path):
    scored = score_counts(seven(spark), 2)
    assert scored.kept.count() == 14
    d = {r["id"]: r["discarded"] for r in scored.discarded.collect() if r["discarded"] > 0}
    assert set(d) == {"c", "d", "g"}
    assert near(d["c"], Fr(2, 3)) and near(d["d"], 1) and near(d["g"], Fr(3, 4))
    got = {k: v for k, v in scores_of(scored.scores()).items() if v[0] is not None}
    assert near(got[("a", "f")][0], Fr(3, 4))
    assert near(got[("b", "e")][0], Fr(2, 3))
    assert near(got[("b", "c")][0], Fr(1, 3)) and near(got[("b", "c")][1], Fr(1, 3))
    assert near(got[("a", "g")][0], Fr(1, 4)) and near(got[("a", "g")][1], Fr(3, 8))
    assert clusters(spark, "abcdefg", scored, tmp_path) == [set("afg"), set("bce"), {"d"}]


def test_seven_edge_range(spark, tmp_path):
    vertices, edges = label_graph(seven(spark))
    scored = score_graph(edges, vertices, None, (0.0, 1.0), (0.3, 1.0))
    assert scored.kept.count() == 14
    check(scored, {("b", "c"): (1, 0), ("b", "d"): (1, 0), ("c", "d"): (1, 0),
                   ("b", "e"): (Fr(2, 3), 0), ("c", "e"): (Fr(2, 3), 0), ("d", "e"): (Fr(2, 3), 0)})
    assert clusters(spark, "abcdefg", scored, tmp_path) == [{"a"}, set("bcde"), {"f"}, {"g"}]


def test_seven_vertex_range(spark, tmp_path):
    vertices, edges = label_graph(seven(spark))
    scored = score_graph(edges, vertices, None, (0.1, 1.0), None)
    assert scored.kept.count() == 18
    check(scored, {("b", "c"): (1, 0), ("b", "d"): (1, 0), ("c", "d"): (1, 0),
                   ("a", "f"): (Fr(3, 4), Fr(1, 8)), ("f", "g"): (Fr(3, 4), Fr(1, 8)),
                   ("a", "g"): (Fr(3, 4), Fr(1, 4))})
    kept = vertices.where(F.col("weight").between(0.1, 1.0)).select("id").collect()
    ids = [r["id"] for r in kept]
    assert clusters(spark, ids, scored, tmp_path) == [set("afg"), set("bcd")]


@pytest.mark.parametrize("t, names, links", [
    (0.0, "a:0 b:1 c:1 d:1 e:1 f:0 g:0", "0-5 0-6 1-2 1-3 1-4 2-3 2-4 3-4 5-6"),
    (0.7, "a:0 b:1 c:1 d:1 f:0 g:0", "0-4 0-5 1-2 1-3 2-3 4-5"),
])
def test_seven_export(spark, tmp_path, t, names, links):
    counts = seven(spark)
    scored = score_counts(counts, 100)
    vocab = build.vocabulary(counts)
    ids = scored.scores().join(vocab.select(F.col("label").alias("i"), F.col("id").alias("ii")), "i") \
        .join(vocab.select(F.col("label").alias("j"), F.col("id").alias("jj")), "j") \
        .select(F.col("ii").alias("i"), F.col("jj").alias("j"), "similarity")
    verts = vocab.select("id")
    comp = components.connected_components(verts, ids, str(tmp_path / "cc"))
    pairs = export.threshold_pairs(ids, t)
    nodes = export.export_nodes(pairs, vocab.select("id", "label"), comp)
    got_nodes = " ".join(f"{r['name']}:{r['group']}" for r in nodes.orderBy("index").collect())
    got_links = " ".join(sorted(f"{r['source']}-{r['target']}" for r in export.export_links(pairs, nodes).collect()))
    assert got_nodes == names
    assert got_links == " ".join(sorted(links.split()))


def f2(spark):
    rows = [("x", "p", 3), ("y", "p", 1), ("x", "q", 1), ("y", "q", 1), ("z", "q", 2)]
    return spark.createDataFrame(rows, "context string, focus string, count bigint")


def test_edge_direction(spark, tmp_path):
    vertices, edges = label_graph(f2(spark))
    w = {r["id"]: r["weight"] for r in vertices.collect()}
    assert w == {"p": 0.25, "q": 0.25, "x": 0.25, "y": 0.125, "z": 0.125}
    e = {(r["src"], r["dst"]): r["weight"] for r in edges.collect()}
    assert e == {("p", "x"): 0.75, ("p", "y"): 0.25, ("q", "x"): 0.25, ("q", "y"): 0.25, ("q", "z"): 0.5}
    scored = score_counts(f2(spark), 100)
    assert scores_of(scored.scores()) == {("p", "q"): (0.5, 0.0)}
    assert clusters(spark, "pqxyz", scored, tmp_path) == [{"p", "q"}, {"x"}, {"y"}, {"z"}]
    assert export.threshold_pairs(scored.scores(), 0.5).count() == 0


def test_repeated_pairs_are_summed(spark):
    split = f2(spark).where("context <> 'x' OR focus <> 'p'").unionByName(
        spark.createDataFrame([("x", "p", 1), ("x", "p", 2)], "context string, focus string, count bigint"))
    assert scores_of(score_counts(split, 100).scores()) == {("p", "q"): (0.5, 0.0)}


def supplied(spark, edges, n=4, weight=0.25):
    v = spark.createDataFrame([(i, str(i), weight) for i in range(n)], "id bigint, label string, weight double")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    return v, e


def test_error_term_is_half_the_worst_case(spark):
    # i=0, j=1, x=2, y=3
    v, e = supplied(spark, [(0, 2, 5 / 8), (0, 3, 3 / 8), (1, 2, 0.5), (1, 3, 0.5)])
    full = score_graph(e, v, None, (0.0, 1.0), None)
    check(full, {(0, 1): (Fr(7, 8), 0)})
    assert near(full.terms.collect()[0]["shared"], Fr(-7, 4))
    pruned = score_graph(e, v, None, (0.0, 1.0), (0.5, 1.0))
    check(pruned, {(0, 1): (Fr(1, 2), Fr(3, 16))})
    assert near(pruned.terms.collect()[0]["shared"], -1)


F4_EDGES = [(0, 3, 0.5), (1, 3, -0.75), (2, 3, 0.25), (0, 4, 0.25), (2, 4, 0.5), (0, 9, 0.25)]


@pytest.mark.parametrize("cap, erange, kept, expected, groups", [
    (None, (-1.0, 1.0), 5, {(0, 2): (Fr(2, 3), 0), (0, 1): (0, 0), (1, 2): (0, 0)}, [{0, 1, 2}, {3}, {4}, {5}]),
    (None, (0.0, 1.0), 4, {(0, 2): (Fr(2, 3), 0)}, [{0, 2}, {1}, {3}, {4}, {5}]),
    (100, None, 5, {(0, 2): (Fr(4, 7), Fr(1, 7)), (0, 1): (0, Fr(1, 7)), (1, 2): (0, 0)}, [{0, 1, 2}, {3}, {4}, {5}]),
    (2, None, 4, {(0, 2): (Fr(2, 7), Fr(2, 7)), (0, 1): (0, Fr(1, 7))}, [{0, 1, 2}, {3}, {4}, {5}]),
])
def test_signed_weights_and_dangling_edge(spark, tmp_path, cap, erange, kept, expected, groups):
    v, e = supplied(spark, F4_EDGES, n=6, weight=1 / 8)
    scored = score_graph(e, v, cap, (0.0, 1.0), erange)
    assert scored.kept.count() == kept
    check(scored, expected)
    assert clusters(spark, list(range(6)), scored, tmp_path) == [frozenset(g) for g in groups]


def test_zero_weights_give_null_similarity(spark):
    v, e = supplied(spark, [(0, 2, 0.0), (1, 2, 0.0)])
    got = scores_of(score_graph(e, v, 10, (0.0, 1.0)).scores())
    assert got == {(0, 1): (None, None)}


def test_cap_zero_keeps_nothing(spark):
    v, e = supplied(spark, F4_EDGES, n=6)
    assert score_graph(e, v, 0, (0.0, 1.0)).scores().count() == 0


def test_wide_ids_are_not_truncated(spark):
    big = 2**32 + 1
    v = spark.createDataFrame([(big, "a", 0.5), (big + 1, "b", 0.5), (7, "c", 0.5)], "id bigint, label string, weight double")
    e = spark.createDataFrame([(big, 7, 1.0), (big + 1, 7, 1.0)], "src bigint, dst bigint, weight double")
    got = scores_of(score_graph(e, v, 10, (0.0, 1.0)).scores())
    assert got == {(big, big + 1): (1.0, 0.0)}


def test_self_pair_only(spark):
    counts = spark.createDataFrame([("a", "a", 2)], "context string, focus string, count bigint")
    vertices, edges = label_graph(counts)
    assert [tuple(r) for r in vertices.collect()] == [("a", 1.0)]
    assert [tuple(r) for r in edges.collect()] == [("a", "a", 1.0)]
    assert score_counts(counts, 100).scores().count() == 0


def test_empty_input_gives_empty_tables(spark):
    counts = spark.createDataFrame([], "context string, focus string, count bigint")
    vertices, edges = label_graph(counts)
    assert vertices.count() == 0 and edges.count() == 0
    assert score_counts(counts, 100).scores().count() == 0


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = [(f"w{k % 97}",) for k in range(2000)]
    one = spark.createDataFrame(rows, "label string").coalesce(1)
    many = spark.createDataFrame(rows, "label string").repartition(7)
    a = {r["label"]: r["id"] for r in dense_ids(one, "label").collect()}
    b = {r["label"]: r["id"] for r in dense_ids(many, "label").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(97))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)


def test_block_split_pairs_equal_plain_pairs(spark, monkeypatch):
    edges = spark.createDataFrame(
        [(s, d, 1.0 / (1 + (s * d) % 5)) for d in range(3) for s in range(40 * (d + 1)) if (s + d) % 3],
        "src bigint, dst bigint, weight double",
    )
    plain = {tuple(r) for r in similarity.shared_context_pairs(edges, [], 1000).collect()}
    monkeypatch.setattr(similarity, "BLOCK", 7)
    split = similarity.shared_context_pairs(edges, [], None).collect()
    assert len(split) == len(plain)
    assert {tuple(r) for r in split} == plain
