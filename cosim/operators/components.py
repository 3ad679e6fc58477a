"""Connected components by alternating large-star and small-star rounds.

Each round rewrites the edge set so that every vertex moves closer to the
smallest vertex of its component (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014).  The process needs O(log^2 n) rounds, far
fewer than label propagation on long paths, and stops at a star forest whose
centres are the component minima.

Every round is written as a Parquet table under ``state_dir``; that cuts the
lineage, survives lost executors and lets a stopped run resume from its last
complete round.  Vertex keys may be any orderable type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.session import fresh_dir
from cosim.sources import storage

ROUND_PREFIX = "round-"


class NotConverged(RuntimeError):
    pass


def undirected(pairs: DataFrame, a: str = "i", b: str = "j") -> DataFrame:
    """Distinct ``(hi, lo)`` edges with ``hi > lo``; self-loops dropped."""
    return (
        pairs.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest vertex of ``u``'s
    closed neighbourhood."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    bigger = both.where(F.col("v") > F.col("u"))
    return undirected(bigger.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")), "a", "b")


def small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and each smaller neighbour of ``u`` to the smallest of them."""
    low = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    moved = edges.join(low, edges.hi == low.u).select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return undirected(moved.unionByName(centre), "a", "b")


def is_star_forest(edges: DataFrame) -> bool:
    """True when every ``hi`` has exactly one ``lo`` and no ``lo`` is also a ``hi``.

    One aggregation over vertex roles; only a single count reaches the driver.
    """
    roles = edges.select(F.col("hi").alias("v"), F.lit(1).alias("is_hi"), F.col("lo").alias("p")).unionByName(
        edges.select(F.col("lo").alias("v"), F.lit(0).alias("is_hi"), F.lit(None).cast(edges.schema["lo"].dataType).alias("p"))
    )
    per_vertex = roles.groupBy("v").agg(
        F.max("is_hi").alias("hi_role"),
        F.min("is_hi").alias("lo_role"),
        F.min("p").alias("first_parent"),
        F.max("p").alias("last_parent"),
    )
    bad = per_vertex.where(
        ((F.col("hi_role") == 1) & (F.col("lo_role") == 0)) | (F.col("first_parent") != F.col("last_parent"))
    )
    return bad.limit(1).count() == 0


def _round_path(state_dir: str, n: int) -> str:
    return f"{state_dir}/{ROUND_PREFIX}{n:05d}"


def last_saved_round(spark: SparkSession, state_dir: str) -> int | None:
    """Largest round whose table was committed (has ``_SUCCESS``)."""
    done = []
    for name in storage.list_names(spark, state_dir):
        if name.startswith(ROUND_PREFIX) and storage.exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            done.append(int(name[len(ROUND_PREFIX):]))
    return max(done) if done else None


def star_edges(
    spark: SparkSession,
    pairs: DataFrame,
    state_dir: str,
    max_rounds: int = 60,
    stop_after: int | None = None,
) -> DataFrame:
    """Converged ``(hi, lo)`` star edges: ``lo`` is the smallest vertex of ``hi``'s component.

    Resumes from the last committed round in ``state_dir``.  ``stop_after`` ends
    the run after that many rounds of this call (to model an interrupted job).
    Raises :class:`NotConverged` after ``max_rounds`` rounds.
    """
    start = last_saved_round(spark, state_dir)
    rounds_here = 0
    if start is None:
        # A star forest is a fixed point of a round, so the first round runs
        # straight from the pairs without checking or saving them.
        if stop_after is not None and stop_after < 1:
            raise InterruptedError("stopped before the first round")
        small_star(large_star(undirected(pairs))).write.mode("overwrite").parquet(_round_path(state_dir, 1))
        start = 1
        rounds_here = 1
    current = spark.read.parquet(_round_path(state_dir, start))
    n = start
    while True:
        if is_star_forest(current):
            return current
        if n >= max_rounds:
            raise NotConverged(f"components did not converge in {max_rounds} rounds")
        if stop_after is not None and rounds_here >= stop_after:
            raise InterruptedError(f"stopped after round {n}")
        nxt = small_star(large_star(current))
        n += 1
        rounds_here += 1
        nxt.write.mode("overwrite").parquet(_round_path(state_dir, n))
        current = spark.read.parquet(_round_path(state_dir, n))


def connected_components(
    vertices: DataFrame,
    pairs: DataFrame,
    state_dir: str | None = None,
    max_rounds: int = 60,
    stop_after: int | None = None,
) -> DataFrame:
    """``(id, component)`` for every vertex of ``vertices`` (column ``id``).

    ``pairs`` has columns ``i, j``; every pair joins its endpoints whatever its
    score.  ``component`` is the smallest member; a vertex in no pair is alone.
    """
    spark = vertices.sparkSession
    state_dir = state_dir or fresh_dir(spark, "components")
    stars = star_edges(spark, pairs.select("i", "j"), state_dir, max_rounds, stop_after)
    return vertices.select("id").join(
        stars.select(F.col("hi").alias("id"), F.col("lo").alias("component")), "id", "left"
    ).select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
