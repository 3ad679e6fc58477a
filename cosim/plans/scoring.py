"""Composition of pruning and scoring for any graph (ids or labels as keys)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosim.operators import prune, similarity
from cosim.operators.prune import Range
from cosim.session import save


@dataclass
class ScoredGraph:
    kept: DataFrame        # (src, dst, weight)
    discarded: DataFrame   # (id, discarded)
    masses: DataFrame      # (id, kept, discarded)

    @cached_property
    def terms(self) -> DataFrame:
        """``(i, j, overlap, shared, kept_i, kept_j, discarded_i, discarded_j)``; clusters don't need it."""
        return similarity.score_pruned(self.kept, save(self.masses))

    def scores(self) -> DataFrame:
        """``(i, j, similarity, error)``"""
        return similarity.scores(self.terms)

    def distances(self) -> DataFrame:
        """``(i, j, distance, error)``"""
        return similarity.relative_l1(self.terms)

    def links(self) -> DataFrame:
        """``(i, j)`` that connect the same vertices as all scored pairs do.

        Any two sources of a kept context are scored, so its smallest one linked with
        each other one is enough: as many links as edges.
        """
        first = self.kept.groupBy("dst").agg(F.min("src").alias("i"))
        return self.kept.join(first, "dst").where("src != i").select("i", F.col("src").alias("j"))


def prune_graph(
    edges: DataFrame,
    vertices: DataFrame | None,
    cap: int | None = None,
    vertex_range: Range = None,
    edge_range: Range = None,
) -> tuple[DataFrame, DataFrame]:
    """Kept edges, saved, and ``(id, discarded)`` in cap mode (``cap`` set) or weight mode.

    ``vertices=None`` declares that every edge endpoint is a vertex whose
    weight passes the vertex range (a built graph with range [0, 1]); the
    endpoint joins are then skipped.
    """
    if cap is not None:
        if vertices is None:
            kept = save(prune.top_in_edges(edges, cap))
            raw = edges.groupBy(F.col("src").alias("id")).agg(F.sum(F.abs("weight")).alias("_raw"))
            discarded = raw.join(prune.kept_mass(kept), "id", "left").select(
                "id",
                F.greatest(F.lit(0.0), F.col("_raw") - F.coalesce(F.col("kept"), F.lit(0.0))).alias("discarded"),
            )
            return kept, discarded
        kept, discarded = prune.prune_by_in_degree(edges, vertices, cap, vertex_range, edge_range)
        return save(kept), discarded
    if vertices is None:
        flagged = edges.withColumn("kept", F.coalesce(prune.in_range(F.col("weight"), edge_range), F.lit(False)))
        kept = save(flagged.where("kept").select("src", "dst", "weight"))
        discarded = (
            flagged.where(~F.col("kept")).groupBy(F.col("src").alias("id"))
            .agg(F.sum(F.abs("weight")).alias("discarded"))
        )
        return kept, discarded
    kept, discarded = prune.prune_by_weight(prune.edge_triplets(edges, vertices), vertex_range, edge_range)
    return save(kept), discarded


def scores_of(pairs: DataFrame, edges: DataFrame, cap: int) -> DataFrame:
    """``(i, j, similarity, error)`` in cap mode of the given ``(i, j)`` alone.

    The values are those of :func:`score_graph` without vertices; pairs that share
    no kept destination are left out, as they are there.
    """
    kept, discarded = prune_graph(save(edges), None, cap)
    masses = prune.vertex_masses(kept, discarded)
    terms = similarity.exact_similarity_of(pairs, kept).where("shared_contexts > 0").withColumnRenamed("similarity", "overlap")
    for side in ("i", "j"):
        terms = terms.join(masses.toDF(side, f"kept_{side}", f"discarded_{side}"), side)
    return similarity.scores(terms)


def score_graph(
    edges: DataFrame,
    vertices: DataFrame | None,
    cap: int | None = None,
    vertex_range: Range = None,
    edge_range: Range = None,
) -> ScoredGraph:
    # Pruning reads the edges twice (kept edges and total out-mass) and the
    # kept edges feed both the masses and the self-join: compute each once.
    return score_saved(save(edges), vertices, cap, vertex_range, edge_range)


def score_saved(
    edges: DataFrame,
    vertices: DataFrame | None,
    cap: int | None = None,
    vertex_range: Range = None,
    edge_range: Range = None,
) -> ScoredGraph:
    """:func:`score_graph` for edges that are cheap to read again."""
    kept, discarded = prune_graph(edges, vertices, cap, vertex_range, edge_range)
    return ScoredGraph(kept, discarded, prune.vertex_masses(kept, discarded))
