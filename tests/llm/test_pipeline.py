"""All stages of the corpus pipeline on small tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, taken string, score double"


def words(first, n):
    return " ".join(f"w{first + k}" for k in range(n))


def write(spark, folder, rows):
    table = spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), 7, "x", 7.0) for i, t, s in rows], SCHEMA)
    table.write.parquet(f"{folder}/documents.parquet")
    # Made-up toxic word for the test.
    labels = [(i, 1, int("grobian" in (t or ""))) for i, t, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    clean = [(k, words(100 * k, 30 + k), "ab"[k % 2]) for k in range(60)]
    toxic = [(100 + k, f"you grobian {words(130 * k + 50, 30)}", "a") for k in range(40)]
    odd = [(200, None, "a"), (201, "", None), (202, " \n ", "b"), (203, clean[3][1], "a"), (None, words(7000, 25), "b"), (5, clean[5][1], "b")]
    write(spark, tmp_path, clean + toxic + odd)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
            assert docs.where("size != 7 or taken != 'x' or score != 7.0").isEmpty()
            kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["toxicity"] == {i for i, _, _ in clean + odd}
    assert kept["near duplicates"] == kept["secrets"] == kept["toxicity"] - {203}
    assert kept["mixing"] <= kept["secrets"] - {200, 201, 202}
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty() and docs.count() >= 30


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
