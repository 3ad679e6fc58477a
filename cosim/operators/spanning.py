"""Maximum spanning forest of weighted pairs, and the clusters of every threshold in it.

For any threshold, two labels are connected by pairs above it exactly when they are
connected by such pairs of the forest.  So the pairs, of which there may be many times
more than labels, are gone through once for all thresholds.

The forest grows in Borůvka rounds: every cluster takes its strongest pair that leads
out of it, which at least halves the number of clusters that still have one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosim.operators.components import NotConverged, connected_components
from cosim.session import save

# Enough for 2 ** 60 clusters.
MAX_ROUNDS = 60


def _strongest(edges: DataFrame, *key: str) -> DataFrame:
    """The strongest edge per key; of equal ones the last in label order, so no circle can form."""
    return edges.groupBy(*key).agg(F.max(F.struct("weight", "i", "j", "a", "b")).alias("e"))


def _roots(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every cluster with an edge, when each joins the one its strongest edge leads to."""
    ends = edges.withColumn("id", F.explode(F.array("a", "b")))
    best = _strongest(ends, "id")
    other = F.when(F.col("e.a") == F.col("id"), F.col("e.b")).otherwise(F.col("e.a"))
    best = save(best.select("id", other.alias("root"), F.col("e.i").alias("i"), F.col("e.j").alias("j"), F.col("e.weight").alias("weight")))
    # Two clusters that choose the same edge point at each other; the smaller is the root.
    back = best.select(F.col("id").alias("root"), F.col("root").alias("back"))
    top = (F.col("back") == F.col("id")) & (F.col("id") < F.col("root"))
    return best.join(back, "root").select("id", F.when(top, F.col("id")).otherwise(F.col("root")).alias("root"), "i", "j", "weight")


def _follow(roots: DataFrame) -> DataFrame:
    """Replace each root by that root's root until nothing changes: twice as far each time."""
    for _ in range(MAX_ROUNDS):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        jumped = save(roots.join(further, "root").select("id", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved")))
        roots = jumped.select("id", "root")
        if jumped.where("moved").isEmpty():
            return roots
    raise NotConverged("clusters of a round did not find their roots")


def maximum_spanning_forest(pairs: DataFrame) -> DataFrame:
    """``(i, j, weight)``: the pairs that connect the same labels at every threshold.

    ``pairs`` has the same columns and each ``i < j`` once; null weights connect nothing.
    """
    edges = pairs.where("weight is not null and i != j").select(F.col("i").alias("a"), F.col("j").alias("b"), "i", "j", "weight")
    edges = save(edges)
    forest = edges.select("i", "j", "weight").limit(0)
    for _ in range(MAX_ROUNDS):
        if edges.isEmpty():
            return forest
        chosen = save(_roots(edges))
        forest = forest.unionByName(chosen.select("i", "j", "weight").distinct())
        roots = _follow(chosen.select("id", "root"))
        left, right = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
        moved = edges.join(left, "a").join(right, "b").where("root_a != root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"), "i", "j", "weight"
        )
        edges = save(_strongest(moved, "a", "b").select("e.*"))
    raise NotConverged(f"the forest still grew after {MAX_ROUNDS} rounds")


def clusters_at(forest: DataFrame, labels: DataFrame, thresholds: tuple[float, ...]) -> DataFrame:
    """``(t, label, cluster, size)`` for every threshold and label; a pair joins if its weight is above ``t``.

    All thresholds are solved together, each with vertices of its own.
    """
    t = F.explode(F.array(*[F.lit(x) for x in thresholds])).alias("t")
    edges = forest.select(t, "i", "j", "weight").where("weight > t")
    vertices = labels.select(t, "label").select(F.struct("t", "label").alias("id"))
    joined = connected_components(
        vertices, edges.select(F.struct("t", F.col("i").alias("label")).alias("i"), F.struct("t", F.col("j").alias("label")).alias("j"))
    )
    clusters = save(joined.select("id.t", "id.label", F.col("component.label").alias("cluster")))
    sizes = clusters.groupBy("t", "cluster").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, ["t", "cluster"]).select("t", "label", "cluster", "size")
