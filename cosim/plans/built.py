"""Similarity jobs on the graph built from delivered pair records.

The graph is keyed by label: label order is id order, so ties, pair
orientation (``label_i < label_j``) and component minima are the same as with
dense ids, and the id encoding joins are needed only where ids are output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosim.operators import alike, build, components, similarity, spanning
from cosim.operators.export import threshold_pairs
from cosim.operators.numbering import dense_ids
from cosim.plans.scoring import ScoredGraph, score_graph, score_saved, scores_of
from cosim.plans.records import record_counts
from cosim.session import fresh_dir, save
from cosim.sources import writers

CAP = 100


def label_graph(counts: DataFrame, unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """Vertices ``(id, weight)`` and edges ``(src, dst, weight)`` keyed by label.

    ``unique`` declares that each (context, focus) occurs once in ``counts``.
    """
    vertices, edges = build.build_graph(counts, unique)
    return vertices.withColumnRenamed("label", "id"), edges


def score_counts(counts: DataFrame, cap: int | None = CAP, vertex_range=None, edge_range=None,
                 unique: bool = False) -> ScoredGraph:
    """Score a label-keyed built graph.

    Built vertex weights lie in (0, 1], so a vertex range that contains
    [0, 1] is passed as ``None`` and costs nothing.
    """
    vertices, edges = label_graph(counts, unique)
    needs_vertices = vertex_range is not None and (vertex_range[0] > 0 or vertex_range[1] < 1)
    return score_graph(edges, vertices if needs_vertices else None, cap,
                       vertex_range if needs_vertices else None, edge_range)


def labelled(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(F.col("i").alias("label_i"), F.col("j").alias("label_j"), *columns)


def capped_scores_of_counts(counts: DataFrame, cap: int = CAP) -> DataFrame:
    """``(label_i, label_j, similarity, error)`` with an in-degree cap, all vertices kept."""
    return labelled(score_counts(counts, cap, unique=True).scores(), "similarity", "error")


def capped_scores(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return capped_scores_of_counts(record_counts(spark, data_dir), cap)


def score_similarity_capped(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score pairs (cap 100) and save the labelled scores; returns the saved table."""
    out_dir = out_dir or fresh_dir(spark, "similarity")
    capped_scores(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def score_similarity_weight_range(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_counts(record_counts(spark, data_dir), None, (1e-5, 1.0), (0.01, 1.0), unique=True)
    return labelled(scored.scores(), "similarity", "error")


def labelled_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped_scores(spark, data_dir).select("label_i", "label_j", "similarity")


def labelled_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped_scores(spark, data_dir).select(
        "label_i", "label_j", (F.lit(1.0) - F.col("similarity")).alias("distance"), "error"
    )


def exact_scores(counts: DataFrame) -> DataFrame:
    """Unpruned ``(label_i, label_j, similarity)``; hot contexts are split into blocks."""
    _, edges = label_graph(counts, unique=True)
    return labelled(similarity.exact_similarity(save(edges)), "similarity")


def exact_scores_of(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Unpruned ``(label_i, label_j, shared_contexts, similarity)`` of the given label pairs only."""
    _, edges = label_graph(counts, unique=True)
    asked = pairs.select(F.col("label_i").alias("i"), F.col("label_j").alias("j"))
    return labelled(similarity.exact_similarity_of(asked, save(edges)), "shared_contexts", "similarity")


def capped_scores_of(pairs: DataFrame, counts: DataFrame, cap: int = CAP) -> DataFrame:
    """The rows of :func:`capped_scores_of_counts` for the given label pairs only."""
    _, edges = label_graph(counts, unique=True)
    asked = pairs.select(F.col("label_i").alias("i"), F.col("label_j").alias("j"))
    return labelled(scores_of(asked, edges, cap), "similarity", "error")


def exact_similarity_unpruned(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_scores(record_counts(spark, data_dir))


def interchangeable_objects(spark: SparkSession, data_dir: str, limit: float = 0.501) -> DataFrame:
    """All label pairs more than half alike on the unpruned graph, with the counts behind them."""
    counts = record_counts(spark, data_dir)
    pairs = alike.pairs_above(build.conditional_edges(counts), limit)
    seen = build.focus_counts(counts)
    return (
        labelled(pairs, "similarity", "shared_contexts")
        .join(seen.toDF("label_i", "count_i"), "label_i")
        .join(seen.toDF("label_j", "count_j"), "label_j")
        .select("label_i", "label_j", "similarity", "shared_contexts", "count_i", "count_j")
    )


def pruning_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores at cap 20 against the exact scores of the same pairs."""
    counts = record_counts(spark, data_dir)
    pruned = labelled(score_counts(counts, 20, unique=True).scores(), "similarity", "error").where(
        F.col("similarity").isNotNull()
    )
    pruned = save(pruned)
    exact = exact_scores_of(pruned, counts).select("label_i", "label_j", F.col("similarity").alias("exact"))
    gap = F.col("exact") - F.col("similarity")
    return pruned.join(exact, ["label_i", "label_j"], "left").select(
        "label_i", "label_j", "similarity", "error", "exact",
        gap.alias("gap"),
        (gap <= F.col("error") + F.lit(1e-9)).alias("within_error"),
        (gap <= 2 * F.col("error") + F.lit(1e-9)).alias("within_twice_error"),
    )


def top_similar_per_label(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each label's ``top`` most similar labels (ties to the smaller other label)."""
    sims = capped_scores(spark, data_dir).where(F.col("similarity").isNotNull())
    both = sims.select(
        F.inline(
            F.array(
                F.struct(F.col("label_i").alias("label"), F.col("label_j").alias("other_label"), "similarity"),
                F.struct(F.col("label_j").alias("label"), F.col("label_i").alias("other_label"), "similarity"),
            )
        )
    )
    # Sums of the same terms in another order can differ in the last bit; rank on
    # 12 decimals so such equal scores tie and fall to the smaller label.
    w = Window.partitionBy("label").orderBy(F.round("similarity", 12).desc(), F.col("other_label").asc())
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("label", "rank", "other_label", "similarity")
    )


def in_degree_fanout(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """Per context: in-degree ``n``, ``n(n-1)/2`` pairs uncapped and with the cap."""
    edges = build.conditional_edges(record_counts(spark, data_dir))
    n = F.col("in_degree")
    m = F.least(n, F.lit(cap))
    return (
        edges.groupBy(F.col("dst").alias("label"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
        .select(
            "label", "in_degree",
            F.shiftright(n * (n - 1), 1).cast("bigint").alias("pairs_uncapped"),
            F.shiftright(m * (m - 1), 1).cast("bigint").alias(f"pairs_cap_{cap}"),
        )
    )


def cap_sweep_summary(spark: SparkSession, data_dir: str, caps=(10, 20, 50, 100, 200)) -> DataFrame:
    """Kept edges, scored pairs and error statistics for several caps."""
    edges = save(build.conditional_edges(record_counts(spark, data_dir)))
    kept_parts, stat_parts = [], []
    for k in caps:
        scored = score_saved(edges, None, k)
        tag = F.lit(k).cast("int").alias("k")
        kept_parts.append(scored.kept.agg(F.count(F.lit(1)).alias("kept_edges")).select(tag, "*"))
        stat_parts.append(
            scored.scores()
            .agg(
                F.count(F.lit(1)).alias("scored_pairs"),
                F.avg("similarity").alias("mean_similarity"),
                F.avg("error").alias("mean_error"),
                F.max("error").alias("max_error"),
            )
            .select(tag, "*")
        )
    kept = reduce(DataFrame.unionByName, kept_parts)
    stats = reduce(DataFrame.unionByName, stat_parts)
    return kept.join(stats, "k").select(
        "k", "kept_edges", "scored_pairs", "mean_similarity", "mean_error", "max_error"
    )


# ---------------------------------------------------------------- months

def month_scores(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """Scores of one graph per UTC calendar month of ``observed_at``.

    The month is folded into every vertex key, so all months are pruned and
    scored by the same distributed plan at once; pairs never cross months.
    """
    from cosim.operators import records as rec
    from cosim.sources import tables

    valid = rec.valid_records(
        tables.pair_records(spark, data_dir, "rec_id", "context", "focus", "count", "observed_at")
    ).withColumn("month", F.date_format("observed_at", "yyyy-MM"))
    counts = save(valid.groupBy("month", "context", "focus").agg(F.sum("count").alias("count")))
    keyed = counts.select(
        F.struct("month", F.col("context").alias("label")).alias("context"),
        F.struct("month", F.col("focus").alias("label")).alias("focus"),
        "count",
    )
    s = score_counts(keyed, cap, unique=True).scores()
    return s.select(
        F.col("i.month").alias("month"),
        F.col("i.label").alias("label_i"),
        F.col("j.label").alias("label_j"),
        "similarity",
        "error",
    )


def similarity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_scores(spark, data_dir)


def similarity_change_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month with a preceding month: every pair scored in either, and the change."""
    # Read twice below: for the changes and for the list of months.
    sims = save(month_scores(spark, data_dir).drop("error"))
    following = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM")
    months = sims.select("month").distinct()
    compared = months.join(months.select(following.alias("month")), "month")  # months whose previous month has rows

    # A pair has a row in each month it is scored in, and one in the month after its last.
    of_pair = Window.partitionBy("label_i", "label_j").orderBy("month")
    placed = sims.withColumn("following", following).select(
        "*", F.lag(F.struct("following", "similarity")).over(of_pair).alias("before"), F.lead("month").over(of_pair).alias("later")
    )
    none = F.lit(None).cast("double")
    previous = F.when(F.col("before.following") == F.col("month"), F.col("before.similarity"))
    scored = F.struct("month", previous.alias("previous"), F.col("similarity").alias("current"))
    gone = F.struct(F.col("following").alias("month"), F.col("similarity").alias("previous"), none.alias("current"))
    stays = F.col("later").eqNullSafe(F.col("following"))
    rows = placed.select("label_i", "label_j", F.inline(F.when(stays, F.array(scored)).otherwise(F.array(scored, gone))))
    return rows.join(F.broadcast(compared), "month", "left_semi").select(
        "month", "label_i", "label_j", "previous", "current",
        (F.col("current") - F.col("previous")).alias("change"),
    )


# ---------------------------------------------------------------- clusters

def label_components(spark: SparkSession, counts: DataFrame, scored: ScoredGraph,
                     state_dir: str | None = None) -> DataFrame:
    """``(label, component_label)`` over every vertex of the built graph."""
    labels = build.label_masses(counts).select(F.col("label").alias("id"))
    comp = components.connected_components(labels, scored.links(), state_dir)
    return comp.select(F.col("id").alias("label"), F.col("component").alias("component_label"))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = record_counts(spark, data_dir)
    comp = label_components(spark, counts, score_counts(counts, CAP, unique=True))
    vocab = build.vocabulary(counts)
    sizes = comp.groupBy("component_label").agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(vocab.select(F.col("label").alias("component_label"), F.col("id").alias("component")),
                      "component_label").select("component", "component_label", "size")


def largest_cluster_members(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` largest clusters with their sorted member labels.

    Only the ``top`` clusters' members are gathered, each into one array row.
    """
    counts = record_counts(spark, data_dir)
    comp = label_components(spark, counts, score_counts(counts, CAP, unique=True))
    vocab = build.vocabulary(counts)
    sizes = comp.groupBy("component_label").agg(F.count(F.lit(1)).alias("size")).join(
        vocab.select(F.col("label").alias("component_label"), F.col("id").alias("component")), "component_label"
    )
    # A global top-k (each task keeps its best ``top`` before one final merge),
    # then ranks over those ``top`` rows only.
    best = sizes.orderBy(F.col("size").desc(), F.col("component").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("size").desc(), F.col("component").asc()))
    )
    members = comp.join(F.broadcast(ranked.select("component_label", "rank", "component", "size")), "component_label")
    return members.groupBy("rank", "component", "size").agg(
        F.array_sort(F.collect_list("label")).alias("members")
    ).select(F.col("rank").cast("int").alias("rank"), "component", "size", "members")


THRESHOLDS = tuple(k / 1000 for k in range(101, 902, 100))


def clusters_by_threshold(spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Clusters of the labels joined by pairs above each threshold: ``(t, label, cluster, size)``."""
    counts = record_counts(spark, data_dir)
    pairs = score_counts(counts, CAP, unique=True).scores().select("i", "j", F.col("similarity").alias("weight"))
    forest = spanning.maximum_spanning_forest(pairs.where(F.col("weight") > min(thresholds)))
    return spanning.clusters_at(forest, build.label_masses(counts).select("label"), thresholds)


def _cluster_export(spark: SparkSession, data_dir: str):
    counts = record_counts(spark, data_dir)
    scored = score_counts(counts, CAP, unique=True)
    comp = save(label_components(spark, counts, scored))
    vocab = build.vocabulary(counts)
    sims = save(threshold_pairs(scored.scores(), 0.0))
    ends = sims.select(F.explode(F.array("i", "j")).alias("label")).distinct()
    comp_ids = comp.join(vocab.select(F.col("label").alias("component_label"), F.col("id").alias("group")),
                         "component_label")
    ranked = dense_ids(ends, "label", "index")
    nodes = save(ranked.join(comp_ids, "label").select("index", F.col("label").alias("name"), "group"))
    idx = ranked.select("label", "index")
    links = (
        sims.join(idx.select(F.col("label").alias("i"), F.col("index").alias("source")), "i")
        .join(idx.select(F.col("label").alias("j"), F.col("index").alias("target")), "j")
        .select("source", "target", F.col("similarity").alias("value"))
    )
    return nodes, links


def discover_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair records to clusters, exported as JSON node and link records; returns the nodes."""
    out_dir = out_dir or fresh_dir(spark, "clusters")
    nodes, links = _cluster_export(spark, data_dir)
    writers.write_node_link_json(nodes, links, out_dir)
    return writers.read_node_json(spark, out_dir)


def discover_clusters_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "clusters")
    nodes, links = _cluster_export(spark, data_dir)
    writers.write_node_link_json(nodes, links, out_dir)
    return writers.read_link_json(spark, out_dir)


def write_node_link_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return discover_clusters(spark, data_dir, out_dir)
