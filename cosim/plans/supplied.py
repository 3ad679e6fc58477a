"""Jobs on a supplied weighted graph (``graph_vertices``, ``graph_edges``).

Vertices with a null weight are not part of the graph; edge rows with a null
or NaN weight are rejected and exact repeats collapse.  An edge whose
endpoint is not a vertex is dangling: it never becomes a triplet, but in cap
mode it still counts in its in-range source's out-mass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.operators import components, export, prune, similarity
from cosim.plans.scoring import ScoredGraph, score_graph
from cosim.session import fresh_dir, materialize
from cosim.sources import tables, writers

VERTEX_RANGE = (1e-6, 1.0)
EDGE_RANGE = (0.0, 0.6)
CAP = 20
THRESHOLD = 0.5


def supplied_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.graph_vertices(spark, data_dir).where(F.col("weight").isNotNull())


def supplied_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune.clean_edges(tables.graph_edges(spark, data_dir))


def prune_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune.prune_vertices(supplied_vertices(spark, data_dir), VERTEX_RANGE)


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune.edge_triplets(supplied_edges(spark, data_dir), supplied_vertices(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune.out_degrees(supplied_edges(spark, data_dir))


def _weight_mode(spark: SparkSession, data_dir: str):
    return prune.prune_by_weight(edge_triplets(spark, data_dir), VERTEX_RANGE, EDGE_RANGE)


def prune_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weight_mode(spark, data_dir)[0]


def discarded_mass_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weight_mode(spark, data_dir)[1]


def _cap_mode(spark: SparkSession, data_dir: str):
    return prune.prune_by_in_degree(
        supplied_edges(spark, data_dir), supplied_vertices(spark, data_dir), CAP, VERTEX_RANGE
    )


def prune_by_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cap_mode(spark, data_dir)[0]


def kept_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune.kept_mass(_cap_mode(spark, data_dir)[0])


def discarded_mass_by_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cap_mode(spark, data_dir)[1]


def capped(spark: SparkSession, data_dir: str) -> ScoredGraph:
    return score_graph(
        supplied_edges(spark, data_dir), supplied_vertices(spark, data_dir), CAP, VERTEX_RANGE
    )


def shared_context_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _cap_mode(spark, data_dir)[0]
    return similarity.shared_context_pairs(kept, [], CAP).select("dst", "i", "j", "w_i", "w_j")


def shared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped(spark, data_dir).terms.select("i", "j", "shared")


def pair_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped(spark, data_dir).terms.select(
        "i", "j", "shared", "kept_i", "kept_j", "discarded_i", "discarded_j"
    )


def relative_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped(spark, data_dir).distances()


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(i, j, similarity)`` of the capped supplied graph."""
    return capped(spark, data_dir).scores().select("i", "j", "similarity")


def symmetric_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.symmetric(similarity_scores(spark, data_dir))


def score_supplied_graph_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped(spark, data_dir).scores()


def score_supplied_graph_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped scores and distances with both vertices' labels; ids stay, as labels may repeat."""
    scored = capped(spark, data_dir).scores().withColumns({"id_i": F.col("i"), "id_j": F.col("j")})
    named = similarity.label_pairs(scored, supplied_vertices(spark, data_dir), ["id_i", "id_j", "similarity", "error"])
    return named.select(
        F.col("id_i").alias("i"), F.col("id_j").alias("j"), "label_i", "label_j",
        "similarity", (F.lit(1.0) - F.col("similarity")).alias("distance"), "error",
    )


def score_supplied_graph_weight_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_graph(
        supplied_edges(spark, data_dir), supplied_vertices(spark, data_dir), None, VERTEX_RANGE, EDGE_RANGE
    ).scores()


def threshold_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.threshold_pairs(similarity_scores(spark, data_dir), THRESHOLD)


def component_table(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                    stop_after: int | None = None) -> DataFrame:
    kept_vertices = prune_vertices(spark, data_dir)
    pairs = capped(spark, data_dir).terms.select("i", "j")
    return components.connected_components(kept_vertices, pairs, state_dir, stop_after=stop_after)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_table(spark, data_dir)


def resume_components_after_stop(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stop the component job after its first round, then restart it from the saved round."""
    state_dir = state_dir or fresh_dir(spark, "components")
    try:
        component_table(spark, data_dir, state_dir, stop_after=1).count()
    except InterruptedError:
        pass
    return component_table(spark, data_dir, state_dir)


def _export(spark: SparkSession, data_dir: str):
    # Nodes and links both read the thresholded pairs: compute them once.
    pairs = materialize(threshold_similarity(spark, data_dir))
    clusters = tables.read_table(spark, data_dir, "cluster_assignments", "id", "component")
    labels = supplied_vertices(spark, data_dir).select("id", "label")
    nodes = materialize(export.export_nodes(pairs, labels, clusters))
    links = export.export_links(pairs, nodes)
    return nodes, links


def export_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "export")
    nodes, links = _export(spark, data_dir)
    writers.write_node_link_json(nodes.select("index", "name", "group"), links, out_dir)
    return writers.read_node_json(spark, out_dir)


def export_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "export")
    nodes, links = _export(spark, data_dir)
    writers.write_node_link_json(nodes.select("index", "name", "group"), links, out_dir)
    return writers.read_link_json(spark, out_dir)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.row_counts(
        {
            "vertices": supplied_vertices(spark, data_dir),
            "edges": supplied_edges(spark, data_dir),
            "pruned_vertices": prune_vertices(spark, data_dir),
            "pruned_edges": prune_by_in_degree(spark, data_dir),
        }
    )


def clean_supplied_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean vertex and edge tables and a quarantine of bad rows with reasons."""
    out_dir = out_dir or fresh_dir(spark, "clean-graph")
    raw_v = tables.graph_vertices(spark, data_dir)
    good_v = raw_v.where(F.col("weight").isNotNull())
    bad_v = raw_v.where(F.col("weight").isNull()).select(
        F.lit("vertex").alias("kind"), F.col("id").alias("src"), F.lit(None).cast("bigint").alias("dst"),
        F.lit(None).cast("double").alias("weight"), F.lit("null_weight").alias("reason"),
    )
    ids = good_v.select("id")
    edges = tables.graph_edges(spark, data_dir).dropDuplicates(["src", "dst", "weight"])
    flagged = (
        edges.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok")), "src", "left")
        .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok")), "dst", "left")
        .withColumn(
            "reason",
            F.when(F.col("weight").isNull(), F.lit("null_weight"))
            .when(F.isnan("weight"), F.lit("nan_weight"))
            .when(F.col("_src_ok").isNull(), F.lit("unknown_src"))
            .when(F.col("_dst_ok").isNull(), F.lit("unknown_dst")),
        )
    )
    bad_e = flagged.where(F.col("reason").isNotNull()).select(
        F.lit("edge").alias("kind"), "src", "dst", "weight", "reason"
    )
    good_v.write.parquet(f"{out_dir}/vertices")
    flagged.where(F.col("reason").isNull()).select("src", "dst", "weight").write.parquet(f"{out_dir}/edges")
    bad_v.unionByName(bad_e).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/edges")
