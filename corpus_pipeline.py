"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cosim.llm.groups import keep_batches_small
from cosim.llm.mixing import mixed_documents
from cosim.llm.ngram_join import keep_one_of_each_group
from cosim.llm.packing import pack_documents
from cosim.llm.secret_scan import redact_secrets
from cosim.llm.toxicity import keep_ordinary
from cosim.session import fresh_dir
from cosim.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled toxic."""
    keep_batches_small(spark)
    return keep_ordinary(docs, read_table(spark, sf_dir, "labels", "doc_id", "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return keep_one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redact_secrets(docs, path="source")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its share of the mix, some twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
