"""Evaluation and exact scores of judged pairs on small tables made for the test."""

from pyspark.sql import functions as F

from cosim.operators.similarity import exact_similarity_of
from cosim.plans import built, judgments


def test_every_threshold_has_a_row_without_judged_pairs(spark, monkeypatch):
    none = spark.createDataFrame([], "label_i string, label_j string, verdict boolean, similarity double, error double")
    monkeypatch.setattr(judgments, "scored_judgments", lambda *_: none)
    rows = judgments.judgment_evaluation(spark, "").orderBy("t").collect()
    assert [r["t"] for r in rows] == list(judgments.THRESHOLDS)
    assert all(r["tp"] == r["tn"] == 0 and r["precision"] is None for r in rows)


def test_capped_scores_of_asked_pairs_equal_a_full_run(spark):
    rows = [(f"c{k * k % 7}", f"f{k % 5}", 1 + k % 4) for k in range(35)] + [("alone", "z", 1)]
    counts = spark.createDataFrame(rows, "context string, focus string, count bigint").groupBy("context", "focus").agg(F.sum("count").alias("count"))
    full = {(r.label_i, r.label_j): r for r in built.capped_scores_of_counts(counts, 2).collect()}
    asked = [("f0", "f1"), ("f0", "f1"), ("f1", "f3"), ("f2", "f4"), ("f0", "z"), ("f0", "unknown")]
    got = built.capped_scores_of(spark.createDataFrame(asked, "label_i string, label_j string"), counts, 2).collect()
    assert {(r.label_i, r.label_j) for r in got} == set(asked) & set(full) and len(got) == len(set(asked) & set(full)) > 0
    for r in got:
        other = full[r.label_i, r.label_j]
        assert abs(r.similarity - other.similarity) < 1e-12 and abs(r.error - other.error) < 1e-12


def test_exact_scores_of_asked_pairs(spark):
    edges = spark.createDataFrame(
        [("a", "x", 0.5), ("a", "y", 0.5), ("b", "x", 1.0), ("c", "z", 1.0)], "src string, dst string, weight double"
    )
    pairs = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "c"), ("a", "unknown")], "i string, j string")
    got = {(r["i"], r["j"]): (r["shared_contexts"], r["similarity"]) for r in exact_similarity_of(pairs, edges).collect()}
    assert got == {("a", "b"): (1, 0.5), ("a", "c"): (0, 0.0), ("a", "unknown"): (None, None)}
