"""Estimates checked against exact answers computed by DuckDB or Spark."""

import pytest
from pyspark.sql import functions as F

from cosim.plans import judgments
from tests.conftest import data_root

VALID = """
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY ALL),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus)
"""


def test_classifier_beats_the_majority_answer_on_held_out_pairs(spark):
    d = f"{data_root()}/sf0.1"
    out = judgments.similar_pair_classifier(spark, d)
    test = out.where(F.col("split") == "test")
    acc = test.agg(F.avg((F.col("predicted") == F.col("verdict")).cast("double"))).first()[0]
    share = test.agg(F.avg(F.col("verdict").cast("double"))).first()[0]
    assert test.count() > 50
    assert acc > max(share, 1 - share)


def test_confusion_counts_cover_every_judged_pair(spark):
    d = f"{data_root()}/sf0.01"
    rows = judgments.judgment_evaluation(spark, d).orderBy("t").collect()
    totals = {r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in rows}
    assert len(totals) == 1
    predicted = [r["tp"] + r["fp"] for r in rows]
    assert predicted == sorted(predicted, reverse=True)
