"""Jobs over delivered pair records: cleaning, the correlation graph and its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.operators import build, records
from cosim.session import fresh_dir, save
from cosim.sources import storage, tables, writers

COUNT_COLUMNS = ("rec_id", "context", "focus", "count")


def valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records, one per ``rec_id``, with only the columns a build needs."""
    return records.valid_records(tables.pair_records(spark, data_dir, *COUNT_COLUMNS))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(context, focus, count)``: c(x, y) of the valid records.

    Materialised once: every graph quantity (edges, n(y), T, vertex weights,
    ids) reads it, and the de-duplication shuffle should run only once.
    """
    return save(records.pair_counts(valid_pairs(spark, data_dir)))


def dedupe_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record once, whatever it holds."""
    return records.dedupe_records(tables.pair_records(spark, data_dir, *records.RECORD_COLUMNS))


def invalid_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.invalid_records(tables.pair_records(spark, data_dir, "rec_id", "batch_id", "focus", "count"))


def validate_pair_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table ``(rec_id, batch_id, reason)`` and return it."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    invalid_pair_records(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.vocabulary(record_counts(spark, data_dir)).select("label", "id")


def encode_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = record_counts(spark, data_dir)
    return build.encode_counts(counts, build.vocabulary(counts))


def focus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = record_counts(spark, data_dir)
    n = build.focus_counts(counts)
    return build.with_ids(build.vocabulary(counts), n, {"focus": "focus_id"}).select(
        "focus_id", "focus", "count"
    )


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``total`` = T and ``records`` = distinct valid rec_id."""
    valid = valid_pairs(spark, data_dir)
    return valid.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("records"),
    )


def labelled_vertices(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(id, label, weight)``."""
    return build.vertex_weights(counts).join(vocab, "label").select("id", "label", "weight")


def labelled_edges(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(src, dst, src_label, dst_label, weight)``."""
    edges = build.conditional_edges(counts).select(
        F.col("src").alias("src_label"), F.col("dst").alias("dst_label"), "weight"
    )
    return build.with_ids(vocab, edges, {"src_label": "src", "dst_label": "dst"}).select(
        "src", "dst", "src_label", "dst_label", "weight"
    )


def labelled_vertices_by_label(counts: DataFrame) -> DataFrame:
    """``(label, weight)`` without ids."""
    return build.vertex_weights(counts)


def labelled_edges_by_label(counts: DataFrame) -> DataFrame:
    """``(src_label, dst_label, weight)`` without ids."""
    return build.conditional_edges(counts).select(
        F.col("src").alias("src_label"), F.col("dst").alias("dst_label"), "weight"
    )


def vertex_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = record_counts(spark, data_dir)
    return labelled_vertices(counts, build.vocabulary(counts))


def conditional_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = record_counts(spark, data_dir)
    return labelled_edges(counts, build.vocabulary(counts)).select("src", "dst", "weight")


# ---------------------------------------------------------------- saved graphs

CURRENT = "_CURRENT"


def publish_graph(
    spark: SparkSession,
    counts: DataFrame,
    out_dir: str,
    stop_after: str | None = None,
) -> dict:
    """Save ``vertices`` and ``edges`` of the graph of ``counts`` under ``out_dir``.

    Both tables and their row counts (``row_counts``) go to a new version folder; a
    marker that names it is added only after all writes committed, so readers see
    either the previous complete graph or the new one, never a mix, and a rerun
    after a stop publishes exactly one clean copy.  Returns row counts gathered
    while writing (``observe``), without extra passes.
    """
    import uuid

    vocab = build.vocabulary(counts)
    version = f"v-{uuid.uuid4().hex[:12]}"
    base = f"{out_dir}/{version}"
    v_obs = F.count(F.lit(1)).alias("vertices")
    e_obs = F.count(F.lit(1)).alias("edges")
    from pyspark.sql import Observation

    vo, eo = Observation("vertices"), Observation("edges")
    labelled_vertices(counts, vocab).observe(vo, v_obs).write.parquet(f"{base}/vertices")
    if stop_after == "vertices":
        raise InterruptedError("stopped after writing vertices")
    labelled_edges(counts, vocab).observe(eo, e_obs).write.parquet(f"{base}/edges")
    if stop_after == "edges":
        raise InterruptedError("stopped before publishing")
    counted = {**vo.get, **eo.get}
    spark.createDataFrame([(counted["vertices"], counted["edges"])], "vertices bigint, edges bigint").write.parquet(
        f"{base}/row_counts"
    )
    storage.write_marker(spark, f"{out_dir}/{CURRENT}", version)
    return {"version": version, **counted}


def current_graph(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    version = storage.read_marker(spark, f"{out_dir}/{CURRENT}")
    if version is None:
        raise FileNotFoundError(f"no published graph under {out_dir}")
    base = f"{out_dir}/{version.strip()}"
    return spark.read.parquet(f"{base}/vertices"), spark.read.parquet(f"{base}/edges")


def build_graph_from_pair_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and save the graph; invalid records go to ``out_dir/rejected``.

    Returns the saved edge table with both labels.
    """
    out_dir = out_dir or fresh_dir(spark, "graph")
    invalid_pair_records(spark, data_dir).write.parquet(f"{out_dir}/rejected")
    publish_graph(spark, record_counts(spark, data_dir), out_dir)
    return current_graph(spark, out_dir)[1]


def rebuild_graph_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A build that stopped after its vertex table, rerun into the same folder.

    The partial version is never published; the rerun publishes one complete
    version, and a second rerun would publish an identical one.
    """
    out_dir = out_dir or fresh_dir(spark, "graph")
    counts = record_counts(spark, data_dir)
    try:
        publish_graph(spark, counts, out_dir, stop_after="vertices")
    except InterruptedError:
        pass
    publish_graph(spark, counts, out_dir)
    return current_graph(spark, out_dir)[1]


def write_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save summed pair counts as text, report refused rows, and read the text back."""
    out_dir = out_dir or fresh_dir(spark, "pairs-text")
    refused = writers.write_pairs_text(record_counts(spark, data_dir), f"{out_dir}/pairs")
    refused.write.parquet(f"{out_dir}/refused")
    return writers.read_pairs_text(spark, f"{out_dir}/pairs")


def write_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "edges-text")
    counts = record_counts(spark, data_dir)
    edges = labelled_edges(counts, build.vocabulary(counts))
    writers.write_edges_text(edges, f"{out_dir}/edges")
    return writers.read_edges_text(spark, f"{out_dir}/edges")


def write_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "vertices-text")
    counts = record_counts(spark, data_dir)
    vertices = labelled_vertices(counts, build.vocabulary(counts))
    refused = writers.write_vertices_text(vertices, f"{out_dir}/vertices")
    refused.write.parquet(f"{out_dir}/refused")
    return writers.read_vertices_text(spark, f"{out_dir}/vertices")
