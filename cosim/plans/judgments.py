"""Evaluation of scores against human judgments of label pairs, and a learned
classifier of similar pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosim.plans.built import capped_scores_of, exact_scores_of
from cosim.plans.records import record_counts
from cosim.session import materialize
from cosim.sources import tables

THRESHOLDS = tuple(round(0.1 * k, 1) for k in range(1, 10))


def judged_pairs(judgments: DataFrame) -> DataFrame:
    """``(label_i, label_j, verdict)``: the majority answer per unordered label pair.

    Rows without an answer and pairs of a label with itself are ignored; pairs
    whose answers tie are excluded.
    """
    j = judgments.where(F.col("similar").isNotNull() & (F.col("label_a") != F.col("label_b")))
    votes = j.groupBy(
        F.least("label_a", "label_b").alias("label_i"), F.greatest("label_a", "label_b").alias("label_j")
    ).agg(
        F.sum(F.when(F.col("similar"), 1).otherwise(0)).alias("yes"),
        F.sum(F.when(F.col("similar"), 0).otherwise(1)).alias("no"),
    )
    return votes.where(F.col("yes") != F.col("no")).select(
        "label_i", "label_j", (F.col("yes") > F.col("no")).alias("verdict")
    )


def scored_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged pairs with their capped score (null when unscored)."""
    judged = materialize(judged_pairs(tables.read_table(spark, data_dir, "pair_judgments")))
    scores = capped_scores_of(judged, record_counts(spark, data_dir))
    return judged.join(scores, ["label_i", "label_j"], "left")


def similarity_of_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact similarity of every two labels that somebody judged, whatever the answer."""
    judgments = tables.read_table(spark, data_dir, "pair_judgments", "label_a", "label_b")
    asked = judgments.where("label_a <> label_b").select(
        F.least("label_a", "label_b").alias("label_i"), F.greatest("label_a", "label_b").alias("label_j")
    )
    return exact_scores_of(asked, record_counts(spark, data_dir))


def judgment_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall for thresholds 0.1 .. 0.9."""
    scored = scored_judgments(spark, data_dir)
    ts = F.array(*[F.lit(t) for t in THRESHOLDS])
    predicted = F.coalesce(F.col("similarity") > F.col("t"), F.lit(False))
    rows = scored.select("verdict", "similarity", F.explode(ts).alias("t")).withColumn("p", predicted)
    counts = rows.groupBy("t").agg(
        F.sum((F.col("p") & F.col("verdict")).cast("bigint")).alias("tp"),
        F.sum((F.col("p") & ~F.col("verdict")).cast("bigint")).alias("fp"),
        F.sum((~F.col("p") & F.col("verdict")).cast("bigint")).alias("fn"),
        F.sum((~F.col("p") & ~F.col("verdict")).cast("bigint")).alias("tn"),
    )
    # Without any judged pair, each threshold still has its row of zeros.
    every = spark.range(1).select(F.explode(ts).alias("t")).join(counts, "t", "left").fillna(0, ["tp", "fp", "fn", "tn"])
    return every.select(
        "t", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def similarity_threshold_from_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the best F1 among 0 and every judged pair's score.

    Positives and negatives are counted per distinct score, rounded so that equal
    scores tie, and accumulated from the top score down: first over a thousand
    ranges of scores, then within each range.
    """
    scored = scored_judgments(spark, data_dir).select(
        F.round(F.coalesce("similarity", F.lit(0.0)), 12).alias("score"),
        F.col("verdict").cast("bigint").alias("pos"),
        (~F.col("verdict")).cast("bigint").alias("neg"),
    )
    zero = spark.range(1).select(
        F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("neg")
    )
    per_score = materialize(
        scored.unionByName(zero).groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        .withColumn("_range", F.floor(F.col("score") * 1000))
    )
    higher = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column, w: F.coalesce(F.sum(column).over(higher(w)), F.lit(0))
    by_range, everything = Window.orderBy(F.col("_range").desc()), Window.partitionBy()
    # Scores lie between 0 and 1, so there are at most 1,001 ranges.
    ranges = per_score.groupBy("_range").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg")).select(
        "_range",
        so_far("_pos", by_range).alias("_tp"),
        so_far("_neg", by_range).alias("_fp"),
        F.sum("_pos").over(everything).alias("P"),
        F.sum(F.col("_pos") + F.col("_neg")).over(everything).alias("N"),
    )
    within = Window.partitionBy("_range").orderBy(F.col("score").desc())
    # tp(t) / fp(t): positives / negatives with score strictly above t.
    cum = per_score.join(F.broadcast(ranges), "_range").select(
        "score",
        (F.col("_tp") + so_far("pos", within)).alias("tp"),
        (F.col("_fp") + so_far("neg", within)).alias("fp"),
        "P",
        "N",
    )
    f1 = cum.select(
        F.col("score").alias("t"),
        F.try_divide(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + (F.col("P") - F.col("tp"))).alias("f1"),
        F.col("N").cast("bigint").alias("judged_pairs"),
    )
    return f1.orderBy(F.col("f1").desc_nulls_last(), F.col("t").asc()).limit(1)


def similar_pair_classifier(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Logistic regression on (similarity, error, both vertex weights) of judged pairs.

    Pairs are split 80/20 by a hash of the pair; the output lists every judged
    pair with its split, verdict, predicted probability and prediction, so
    held-out accuracy is one aggregate away.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from cosim.operators import build

    counts = record_counts(spark, data_dir)
    weights = build.vertex_weights(counts)
    scored = scored_judgments(spark, data_dir)
    feats = (
        scored.join(weights.select(F.col("label").alias("label_i"), F.col("weight").alias("weight_i")), "label_i", "left")
        .join(weights.select(F.col("label").alias("label_j"), F.col("weight").alias("weight_j")), "label_j", "left")
        .select(
            "label_i", "label_j", F.col("verdict").cast("double").alias("label"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
            F.coalesce("error", F.lit(1.0)).alias("error"),
            F.coalesce("weight_i", F.lit(0.0)).alias("weight_i"),
            F.coalesce("weight_j", F.lit(0.0)).alias("weight_j"),
            F.col("similarity").isNotNull().cast("double").alias("scored"),
        )
        .withColumn(
            "split",
            F.when(F.pmod(F.xxhash64("label_i", "label_j", F.lit(seed)), F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train")),
        )
    )
    # Fitting and scoring both read the features; checkpoint them so the
    # pair scores behind them are computed once.
    feats = materialize(feats)
    columns = ["similarity", "error", "weight_i", "weight_j", "scored"]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    train = assembler.transform(feats.where(F.col("split") == "train"))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    # Score with the fitted coefficients as a column expression: the same
    # sigmoid of the linear margin as the model's transform, kept in codegen
    # and free of the model object (whose training summary holds the session).
    margin = F.lit(float(model.intercept))
    for name, w in zip(columns, model.coefficients.toArray()):
        margin = margin + F.lit(float(w)) * F.col(name)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return feats.select(
        "label_i", "label_j", "split", (F.col("label") > 0.5).alias("verdict"),
        probability.alias("probability"),
        (probability > 0.5).alias("predicted"),
    )
