"""Selection and renumbering of scored pairs for a node/link visualisation,
and row-count summaries of graph relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosim.operators.numbering import dense_ids


def threshold_pairs(sim: DataFrame, t: float) -> DataFrame:
    """Pairs with ``similarity > t`` (strict; null never passes)."""
    return sim.where(F.col("similarity") > F.lit(t))


def pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("i", "j")).alias("id")).distinct()


def export_nodes(pairs: DataFrame, labels: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(id, index, name, group)`` for the endpoints of ``pairs`` that have a cluster.

    ``labels`` is ``(id, label)``, ``clusters`` is ``(id, component)``.
    ``index`` is the 0-based rank of ``id``; ids missing from ``clusters`` are dropped.
    """
    ends = pair_endpoints(pairs).join(clusters.select("id", "component"), "id")
    ranked = dense_ids(ends.select("id"), "id", "index")
    return (
        ends.join(ranked, "id")
        .join(labels.select("id", "label"), "id", "left")
        .select("id", "index", F.col("label").alias("name"), F.col("component").alias("group"))
    )


def export_links(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(source, target, value)``: pairs between exported nodes, renumbered to indices."""
    idx = nodes.select("id", "index")
    return (
        pairs.join(idx.select(F.col("id").alias("i"), F.col("index").alias("source")), "i")
        .join(idx.select(F.col("id").alias("j"), F.col("index").alias("target")), "j")
        .select("source", "target", F.col("similarity").alias("value"))
    )


def row_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """``(relation, rows)``: one global count per relation, unioned."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
        for name, df in relations.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
