"""Similarity jobs whose pair counts are derived from other tables by Spark:
word bigrams of documents, part/supplier links of order lines and event-type
transitions of user event sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.operators import build, components, similarity
from cosim.plans.scoring import score_graph
from cosim.session import save
from cosim.sources import tables

# Maximal runs of Unicode letters.
WORD = r"\p{L}+"


def word_bigrams(docs: DataFrame) -> DataFrame:
    """``(context, focus, count)``: each word and the next word of the same text.

    Words come from the whole lower-cased text of every row; pairs are formed
    by array functions inside the row, so no shuffle is needed before the
    partial/final count per pair.
    """
    words = docs.select(F.regexp_extract_all(F.lower(F.col("text")), F.lit(WORD), 0).alias("w"))
    # A text of fewer than two words gives a null array, which explodes to no
    # rows; guarding inside the expression keeps the extraction to one pass.
    pairs = words.select(
        F.explode(
            F.when(
                F.size("w") > 1,
                F.transform(
                    F.sequence(F.lit(1), F.size("w") - 1),
                    lambda k: F.struct(F.element_at("w", k).alias("context"), F.element_at("w", k + 1).alias("focus")),
                ),
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.context").alias("context"), F.col("p.focus").alias("focus")).agg(
        F.count(F.lit(1)).alias("count")
    )


def _label_scores(counts: DataFrame, cap, vertex_range) -> DataFrame:
    vertices, edges = build.build_graph(counts, unique=True)
    vertices = vertices.withColumnRenamed("label", "id")
    return score_graph(edges, vertices if vertex_range else None, cap, vertex_range)


def word_scores(spark: SparkSession, data_dir: str):
    docs = tables.read_table(spark, data_dir, "documents", "text")
    counts = save(word_bigrams(docs))
    return counts, _label_scores(counts, 20, (1e-4, 1.0))


def word_context_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words are used in the most similar contexts (cap 20, vertex range [1e-4, 1])."""
    _, scored = word_scores(spark, data_dir)
    return scored.scores().select(
        F.col("i").alias("label_i"), F.col("j").alias("label_j"), "similarity", "error"
    )


def word_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept words grouped into components of the scored pairs."""
    counts, scored = word_scores(spark, data_dir)
    vertices, _ = build.build_graph(counts, unique=True)
    kept = vertices.where(F.col("weight").between(1e-4, 1.0)).select(F.col("label").alias("id"))
    comp = components.connected_components(kept, scored.terms.select("i", "j"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("label"), F.col("component").alias("component_label"), "size"
    )


def _part_supplier_counts(spark: SparkSession, data_dir: str, parts_as_context: bool) -> DataFrame:
    li = tables.read_table(spark, data_dir, "lineitem", "l_partkey", "l_suppkey").where(
        F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull()
    )
    part = F.concat(F.lit("p"), F.col("l_partkey").cast("string"))
    supp = F.concat(F.lit("s"), F.col("l_suppkey").cast("string"))
    ctx, foc = (part, supp) if parts_as_context else (supp, part)
    return save(li.groupBy(ctx.alias("context"), foc.alias("focus")).agg(F.count(F.lit(1)).alias("count")))


def _exact(counts: DataFrame) -> DataFrame:
    _, edges = build.build_graph(counts, unique=True)
    return similarity.exact_similarity(save(edges)).select(
        F.col("i").alias("label_i"), F.col("j").alias("label_j"), "similarity", F.lit(0.0).alias("error")
    )


def supplier_similarity_by_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers compared by the parts they deliver, unpruned."""
    return _exact(_part_supplier_counts(spark, data_dir, parts_as_context=True))


def part_similarity_by_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts compared by their suppliers, each supplier keeping its 20 strongest in-edges."""
    counts = _part_supplier_counts(spark, data_dir, parts_as_context=False)
    return _label_scores(counts, 20, None).scores().select(
        F.col("i").alias("label_i"), F.col("j").alias("label_j"), "similarity", "error"
    )


def event_transitions(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """``(context, focus, count)``: previous event type -> event type per user.

    Events are ordered by ``(ts, event_id, event_type)`` within a user.  The
    predecessor is found inside ``(user, time bucket)`` groups, and the first
    event of a bucket takes the last event of the user's previous active
    bucket from a one-row-per-bucket summary, so a very active user is spread
    over many tasks instead of one.
    """
    from pyspark.sql import Window

    ev = events.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    ).distinct()
    ev = ev.withColumn("_bucket", F.date_trunc(bucket, "ts"))
    order = [F.col("ts"), F.col("event_id"), F.col("event_type")]
    inside = Window.partitionBy("user_id", "_bucket").orderBy(*order)
    with_prev = ev.withColumn("_prev", F.lag("event_type").over(inside)).withColumn(
        "_first", F.row_number().over(inside) == 1
    )
    key = F.struct("ts", "event_id", "event_type")
    per_bucket = ev.groupBy("user_id", "_bucket").agg(F.max(key).alias("_last"))
    across = Window.partitionBy("user_id").orderBy("_bucket")
    carry = per_bucket.select(
        "user_id", "_bucket", F.lag(F.col("_last.event_type")).over(across).alias("_carry")
    )
    inner = with_prev.where(~F.col("_first")).select(F.col("_prev").alias("context"), F.col("event_type").alias("focus"))
    firsts = with_prev.where("_first").join(carry, ["user_id", "_bucket"]).where(F.col("_carry").isNotNull())
    edge = firsts.select(F.col("_carry").alias("context"), F.col("event_type").alias("focus"))
    return inner.unionByName(edge).groupBy("context", "focus").agg(F.count(F.lit(1)).alias("count"))


def event_type_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types compared by the types that precede them; identical rows count once."""
    events = tables.read_table(spark, data_dir, "events")
    return _exact(save(event_transitions(events)))
