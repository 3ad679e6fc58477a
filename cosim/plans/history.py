"""Clusters that grow month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.operators.components import star_edges
from cosim.operators.records import valid_records
from cosim.plans.built import month_scores
from cosim.session import fresh_dir, save
from cosim.sources import tables, versioned

CLUSTERS = "label string, cluster string"


def add_month(spark: SparkSession, root: str, month: str, labels: DataFrame, pairs: DataFrame) -> bool:
    """Extend the clusters saved under ``root`` by ``pairs`` (``i, j``) and ``labels`` of a later month.

    Only clusters that the new pairs touch are merged; earlier pairs aren't read again.
    Returns False, changing nothing, for a month that was added before or lies before the last one.
    """
    epoch = int(month.replace("-", ""))
    if epoch <= versioned.last_epoch(spark, root):
        return False
    saved = versioned.read(spark, root, "clusters")
    old = saved.select("label", "cluster") if saved is not None else spark.createDataFrame([], CLUSTERS)
    new = labels.select("label").distinct().join(old, "label", "left_anti")
    members = save(
        old.withColumn("previous_cluster", F.col("cluster")).unionByName(
            new.select("label", F.col("label").alias("cluster"), F.lit(None).cast("string").alias("previous_cluster"))
        )
    )
    # A pair of labels links their clusters.
    own = members.select("label", "cluster")
    links = pairs.join(own.toDF("i", "a"), "i").join(own.toDF("j", "b"), "j").where("a != b").select(
        F.col("a").alias("i"), F.col("b").alias("j")
    )
    merged = star_edges(spark, links.distinct(), fresh_dir(spark, "merged-clusters")).toDF("cluster", "into")
    grown = save(
        members.join(merged, "cluster", "left").select("label", F.coalesce("into", "cluster").alias("cluster"), "previous_cluster")
    )
    sizes = grown.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return versioned.publish(spark, root, epoch, {
        "clusters": grown.join(sizes, "cluster").select(F.lit(month).alias("month"), "label", "cluster", "size", "previous_cluster")
    })


def cluster_history_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.701) -> DataFrame:
    """``(month, label, cluster, size, previous_cluster)``: clusters of all pairs so far, after each month."""
    root = out_dir or fresh_dir(spark, "cluster-history")
    scores = save(month_scores(spark, data_dir).where(F.col("similarity") > threshold).select("month", "label_i", "label_j"))
    records = valid_records(tables.pair_records(spark, data_dir, "rec_id", "context", "focus", "count", "observed_at"))
    seen = save(
        records.select(F.date_format("observed_at", "yyyy-MM").alias("month"), F.explode(F.array("context", "focus")).alias("label")).distinct()
    )
    # One row per month reaches the driver.
    for month in sorted(row["month"] for row in seen.select("month").distinct().collect()):
        is_now = F.col("month") == month
        add_month(spark, root, month, seen.where(is_now), scores.where(is_now).toDF("month", "i", "j"))
    return versioned.read_all(spark, root, "clusters")
