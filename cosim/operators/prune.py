"""Pruning of a weighted directed graph and the mass it removes.

Vertices are ``(id, weight)`` and edges ``(src, dst, weight)``; ``id``, ``src``
and ``dst`` may be any orderable type (ids or labels).  Ranges are closed
``(lo, hi)`` tuples; ``None`` means unbounded.  Two exclusive modes:

* weight mode: an edge is kept when both endpoint weights lie in the vertex
  range and its signed weight in the edge range;
* cap mode: among edges whose endpoints are in the vertex range, each
  destination keeps its ``k`` in-edges of largest absolute weight, ties to the
  smaller source.

For each source ``r`` is the absolute mass of its kept out-edges and ``d`` the
mass it lost.  The score error term of a pair is built from ``d``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Range = tuple[float, float] | None


def in_range(col: Column, bounds: Range) -> Column:
    if bounds is None:
        return col.isNotNull()
    lo, hi = bounds
    return col.between(F.lit(lo), F.lit(hi))


def clean_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null or NaN weight and collapse exact repeats."""
    valid = edges.where(F.col("weight").isNotNull() & ~F.isnan("weight"))
    return valid.dropDuplicates(["src", "dst", "weight"])


def prune_vertices(vertices: DataFrame, bounds: Range) -> DataFrame:
    """Vertices whose weight lies in the closed range (null weights never do)."""
    return vertices.where(in_range(F.col("weight"), bounds) & F.col("weight").isNotNull())


def edge_triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(src, dst, src_weight, dst_weight, weight)`` for edges whose endpoints both exist."""
    v = vertices.select("id", "weight")
    return (
        edges.join(v.select(F.col("id").alias("src"), F.col("weight").alias("src_weight")), "src")
        .join(v.select(F.col("id").alias("dst"), F.col("weight").alias("dst_weight")), "dst")
        .select("src", "dst", "src_weight", "dst_weight", "weight")
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` over all edge rows; sources without edges have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def weight_mode_flags(triplets: DataFrame, vertex_range: Range, edge_range: Range) -> DataFrame:
    keep = (
        in_range(F.col("src_weight"), vertex_range)
        & in_range(F.col("dst_weight"), vertex_range)
        & in_range(F.col("weight"), edge_range)
    )
    return triplets.withColumn("kept", F.coalesce(keep, F.lit(False)))


def prune_by_weight(
    triplets: DataFrame, vertex_range: Range, edge_range: Range
) -> tuple[DataFrame, DataFrame]:
    """Weight mode: kept edges ``(src, dst, weight)`` and ``(id, discarded)``.

    Discarded mass counts every failing triplet, including those of sources
    that are themselves out of range; edges with an unknown endpoint are not
    triplets and count nowhere.
    """
    flagged = weight_mode_flags(triplets, vertex_range, edge_range)
    kept = flagged.where("kept").select("src", "dst", "weight")
    discarded = (
        flagged.where(~F.col("kept"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum(F.abs("weight")).alias("discarded"))
    )
    return kept, discarded


def edges_between(edges: DataFrame, kept_vertices: DataFrame) -> DataFrame:
    """Edges whose source and destination are both kept vertices (two semi-joins)."""
    ids = kept_vertices.select("id")
    return edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )


def top_in_edges(edges: DataFrame, k: int) -> DataFrame:
    """Each destination's ``k`` in-edges of largest ``|weight|``, ties to the smaller source.

    Filtering on the rank lets Spark insert a partial group limit before the
    shuffle, so a destination with millions of in-edges ships at most ``k``
    rows per input split to its reducer.
    """
    if k < 0:
        raise ValueError("the in-degree cap must be >= 0")
    if k == 0:
        return edges.where(F.lit(False)).select("src", "dst", "weight")
    w = Window.partitionBy("dst").orderBy(F.abs("weight").desc(), F.col("src").asc())
    return (
        edges.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("src", "dst", "weight")
    )


def prune_by_in_degree(
    edges: DataFrame,
    vertices: DataFrame,
    k: int,
    vertex_range: Range,
    edge_range: Range = None,
) -> tuple[DataFrame, DataFrame]:
    """Cap mode: kept edges and ``(id, discarded)``.

    ``d(i)`` is the absolute out-mass of an in-range source over all its edges
    (edges to unknown or out-of-range vertices included) minus its kept mass,
    clamped at 0; every in-range source with an out-edge gets a row.  An edge
    range is ignored in this mode.
    """
    if edge_range is not None:
        warnings.warn("an edge range is ignored when an in-degree cap is set", stacklevel=2)
    kept_vertices = prune_vertices(vertices, vertex_range)
    kept = top_in_edges(edges_between(edges, kept_vertices), k)
    sources = edges.join(
        kept_vertices.select(F.col("id").alias("src")), "src", "left_semi"
    )
    raw = sources.groupBy(F.col("src").alias("id")).agg(F.sum(F.abs("weight")).alias("_raw"))
    discarded = raw.join(kept_mass(kept), "id", "left").select(
        "id",
        F.greatest(F.lit(0.0), F.col("_raw") - F.coalesce(F.col("kept"), F.lit(0.0))).alias("discarded"),
    )
    return kept, discarded


def kept_mass(kept: DataFrame) -> DataFrame:
    """``(id, kept)``: absolute mass of each source's kept out-edges."""
    return kept.groupBy(F.col("src").alias("id")).agg(F.sum(F.abs("weight")).alias("kept"))


def vertex_masses(kept: DataFrame, discarded: DataFrame) -> DataFrame:
    """``(id, kept, discarded)`` for sources with kept edges; missing ``d`` is 0."""
    return kept_mass(kept).join(discarded, "id", "left").select(
        "id", "kept", F.coalesce(F.col("discarded"), F.lit(0.0)).alias("discarded")
    )
