"""Correlation graph from pair counts.

``c(x, y)`` counts context ``x`` with focus ``y``; ``T`` is the sum of all
counts and ``n(y) = sum_x c(x, y)``.  The graph has

* an edge ``y -> x`` (focus to context) of weight ``c(x, y) / n(y)``, the
  probability of the context given the focus, so each source's out-weights
  sum to 1;
* a vertex per label of weight ``(count as context + count as focus) / 2T``,
  so vertex weights sum to 1 (a self-pair counts twice).

Everything here is keyed by label.  Dense ids (label order) are attached only
where a caller needs ids, by :func:`with_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosim.operators.numbering import dense_ids


def merge_repeats(counts: DataFrame) -> DataFrame:
    """Sum repeated (context, focus) rows into one.

    On the output of a pair-count aggregation the rows are already hash
    partitioned by the pair, so this adds no shuffle.
    """
    return counts.groupBy("context", "focus").agg(F.sum("count").alias("count"))


def total_count(counts: DataFrame) -> DataFrame:
    """One row: ``total`` = T (0 for no pairs)."""
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"))


def focus_counts(counts: DataFrame) -> DataFrame:
    """``(focus, count)``: ``n(y)``, the total of each label in the focus position."""
    return counts.groupBy("focus").agg(F.sum("count").alias("count"))


def conditional_edges(counts: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with src = focus y, dst = context x, weight = c(x,y)/n(y).

    ``counts`` must hold each (context, focus) once (see :func:`merge_repeats`).

    ``n(y)`` is a partial/final aggregate joined back on the focus; a focus with
    many contexts is a skewed join key that AQE splits, and a small ``n`` table
    is broadcast by AQE after its size is measured at run time.
    """
    n = focus_counts(counts).withColumnRenamed("count", "_n")
    return counts.join(n, "focus").select(
        F.col("focus").alias("src"),
        F.col("context").alias("dst"),
        F.try_divide(F.col("count"), F.col("_n")).alias("weight"),
    )


def label_masses(counts: DataFrame) -> DataFrame:
    """``(label, mass)``: count as context plus count as focus."""
    sides = counts.select(
        F.explode(
            F.array(
                F.struct(F.col("context").alias("label"), F.col("count")),
                F.struct(F.col("focus").alias("label"), F.col("count")),
            )
        ).alias("s")
    )
    return sides.groupBy(F.col("s.label").alias("label")).agg(F.sum("s.count").alias("mass"))


def vertex_weights(counts: DataFrame) -> DataFrame:
    """``(label, weight)`` with weight = mass / 2T; T enters as a scalar subquery."""
    t = counts.agg(F.sum("count").cast("double")).scalar()
    return label_masses(counts).select(
        "label", F.try_divide(F.col("mass").cast("double"), 2.0 * t).alias("weight")
    )


def build_graph(counts: DataFrame, unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """Label-keyed graph: vertices ``(label, weight)``, edges ``(src, dst, weight)``.

    Repeated (context, focus) rows are summed first unless ``unique`` says the
    counts come from a pair-count aggregation already.
    """
    if not unique:
        counts = merge_repeats(counts)
    return vertex_weights(counts), conditional_edges(counts)


def vocabulary(counts: DataFrame) -> DataFrame:
    """``(label, id)``: dense ids from 0 in code-point order, one id space for both positions."""
    labels = counts.select(
        F.explode(F.array(F.col("context"), F.col("focus"))).alias("label")
    )
    return dense_ids(labels, "label", "id")


def encode_counts(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(context_id, focus_id, count)`` for label-keyed pair counts."""
    v = vocab.select("label", "id")
    return (
        counts.join(v.withColumnRenamed("label", "context").withColumnRenamed("id", "context_id"), "context")
        .join(v.withColumnRenamed("label", "focus").withColumnRenamed("id", "focus_id"), "focus")
        .select("context_id", "focus_id", "count")
    )


def with_ids(vocab: DataFrame, df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Attach ids to label columns: ``mapping`` maps label column -> id column name."""
    out = df
    for label_col, id_col in mapping.items():
        v = vocab.select(F.col("label").alias(label_col), F.col("id").alias(id_col))
        out = out.join(v, label_col)
    return out
