"""Session helpers: where jobs keep state that must survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Round state, lineage cuts and job outputs without an explicit location live
    here, so every executor (and a restarted driver) can read them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cosim/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of a DataFrame that several branches of a plan read.

    A reliable checkpoint in ``spark.checkpoint.dir`` is computed once, read by
    every branch, and survives the loss of the executors that wrote it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save(df):
    """Like :func:`materialize`, but as a compressed table of a fifth of the size: for all that grows with the data.

    It doesn't keep how rows are dealt out or sorted.
    """
    path = fresh_dir(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
