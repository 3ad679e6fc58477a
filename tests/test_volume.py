"""Large results are neither formed nor moved more often than a job needs."""

from pyspark.sql import functions as F

from cosim.operators.components import connected_components
from cosim.plans import built
from cosim.plans.scoring import score_graph


def test_clusters_take_no_more_links_than_edges(spark):
    edges = spark.range(600).select((F.col("id") * 7 % 90).alias("src"), F.floor(F.col("id") / 20).alias("dst"), F.lit(1.0).alias("weight"))
    edges = edges.where("src % 10 != dst % 10 and dst < 3 or src = 5")
    scored = score_graph(edges, None, 100)
    assert scored.links().count() < scored.kept.count() < scored.terms.count()
    vertices = edges.select(F.col("src").alias("id")).distinct()
    by_links, by_pairs = (connected_components(vertices, pairs) for pairs in (scored.links(), scored.terms.select("i", "j")))
    assert sorted(by_links.collect()) == sorted(by_pairs.collect())


def test_changes_between_months_move_each_score_once(spark, monkeypatch):
    rows = [
        ("2026-01", "a", "b", 0.5), ("2026-02", "a", "b", 0.75), ("2026-02", "a", "c", None), ("2026-03", "a", "c", 0.5),
        ("2026-01", "b", "c", 0.25), ("2026-03", "b", "c", 1.0), ("2026-05", "a", "b", 0.5),
    ]
    scores = spark.createDataFrame(rows, "month string, label_i string, label_j string, similarity double").withColumn("error", F.lit(0.0))
    monkeypatch.setattr(built, "month_scores", lambda *_: scores)
    changes = built.similarity_change_between_months(spark, "")
    assert sorted(map(tuple, changes.collect()), key=lambda r: r[:3]) == [
        ("2026-02", "a", "b", 0.5, 0.75, 0.25), ("2026-02", "a", "c", None, None, None), ("2026-02", "b", "c", 0.25, None, None),
        ("2026-03", "a", "b", 0.75, None, None), ("2026-03", "a", "c", None, 0.5, None), ("2026-03", "b", "c", None, 1.0, None),
    ]
    assert "FullOuter" not in changes._jdf.queryExecution().executedPlan().toString()
