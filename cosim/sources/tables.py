"""Parquet tables of a data folder, read with explicit column selection so the
scan prunes columns and receives pushed-down filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def pair_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Delivered pair counts: rec_id, batch_id, context, focus, count, observed_at, loaded_at."""
    return read_table(spark, data_dir, "pair_records", *columns)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_vertices", "id", "label", "weight")


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges", "src", "dst", "weight")
