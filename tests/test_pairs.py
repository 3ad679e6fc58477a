"""Pairs are formed where they are summed up, whatever the in-degrees."""

import re

import pytest
from pyspark.sql import functions as F

from cosim.operators import similarity


@pytest.fixture
def edges(spark):
    """One context with all 300 sources, and small ones."""
    hub = spark.range(300).select(F.col("id").alias("src"), F.lit(-1).cast("long").alias("dst"), F.lit(0.5).alias("weight"))
    rest = spark.range(900).select((F.col("id") % 300).alias("src"), F.floor(F.col("id") / 7).alias("dst"), (F.col("id") / 900.0).alias("weight"))
    return hub.unionByName(rest).withColumn("extra", F.when(F.col("src") % 3 > 0, F.col("src")))


def test_cells_hold_every_pair_of_every_context_once(spark, edges, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_TASK", 500)
    columns = ["i", "j", "w_i", "w_j", "extra_i", "extra_j"]
    found = similarity.pairs_in_cells(edges, ["extra"])
    expected = similarity.shared_context_pairs(edges, ["extra"]).select(columns)
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, expected.collect()))
    cells = found.select("i", "j", F.spark_partition_id().alias("part")).groupBy("i", "j").agg(F.countDistinct("part").alias("n"))
    assert cells.where("n > 1").isEmpty() and found.select("cell").distinct().count() > 50


def test_pairs_are_summed_without_a_shuffle(edges):
    plan = similarity.exact_similarity(edges)._jdf.queryExecution().executedPlan().toString()
    after_pairing = plan.split("Generate")[0]
    assert "HashAggregate" in after_pairing and "Exchange" not in after_pairing


def test_pruned_graphs_are_scored_without_a_shuffle_of_pairs(spark, edges):
    masses = edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("kept"), F.lit(0.0).alias("discarded"))
    plan = similarity.score_pruned(edges.drop("extra"), masses)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate")[0]


def test_names_and_masses_of_sources_are_not_sent_with_every_edge(spark, edges, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_TASK", 5000)
    named = edges.select(F.format_string("source %04d", "src").alias("src"), "dst", "weight")
    masses = named.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("kept"), F.max("weight").alias("discarded"))
    found = similarity.score_pruned(named, masses)
    pairs = similarity.shared_context_pairs(similarity.attach_masses(named, masses), ["r", "d"])
    columns = ["i", "j", "kept_i", "kept_j", "discarded_i", "discarded_j", F.round("overlap", 9)]
    assert sorted(found.select(columns).collect()) == sorted(similarity.pair_terms(pairs).select(columns).collect())
    assert re.search(r"collect_list\(struct\(src, src#\w+, weight, weight#\w+\)", found._jdf.queryExecution().optimizedPlan().toString())


def test_only_pairs_with_a_touched_source_are_formed(spark):
    edges = spark.range(400).select((F.col("id") % 37).alias("src"), (F.col("id") * 7 % 11).alias("dst"), (1 + F.col("id") % 3).cast("double").alias("weight"))
    edges = edges.dropDuplicates(["src", "dst"]).localCheckpoint()
    masses = edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("kept")).withColumn("discarded", F.lit(0.0))
    touched = spark.createDataFrame([(3,), (20,)], "src long")
    every, some = similarity.score_pruned(edges, masses), similarity.score_pruned(edges, masses, touched)
    columns = ["i", "j", "overlap", "kept_i", "kept_j"]
    wanted = every.where("i in (3, 20) or j in (3, 20)").select(columns).collect()
    assert sorted(some.select(columns).collect()) == sorted(wanted) and len(wanted) > 30


def test_exact_similarity_sends_numbers_instead_of_names(edges, monkeypatch):
    sent, form = [], similarity.pairs_in_cells
    monkeypatch.setattr(similarity, "pairs_in_cells", lambda rows, *args, **named: sent.append(rows) or form(rows, *args, **named))
    named = edges.select(F.format_string("source %04d", "src").alias("src"), "dst", "weight")
    found = similarity.exact_similarity(named).select("i", "j", F.round("similarity", 9))
    terms = similarity.shared_context_pairs(named).groupBy("i", "j").agg(F.round(F.sum(similarity.overlap_term(F.col("w_i"), F.col("w_j"))), 9))
    assert sorted(found.collect()) == sorted(terms.collect())
    assert [rows.schema["src"].dataType.simpleString() for rows in sent] == ["bigint"]


def test_sources_that_share_many_contexts_need_few_cells(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_TASK", 2000)
    edges = spark.range(24_000).select((F.col("id") % 60).alias("src"), F.floor(F.col("id") / 60).alias("dst"), F.lit(0.25).alias("weight"))
    assert similarity.block_count(edges) <= 12  # by rows alone it would be 27
    found = similarity.exact_similarity(edges)
    assert found.count() == 60 * 59 // 2 and found.where("abs(similarity - 100) > 1e-9").isEmpty()
