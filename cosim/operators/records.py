"""Delivered pair records: de-duplication, validation and pair counts.

Re-delivered records repeat their ``rec_id`` with identical values.  Dropping
copies is an aggregate keyed by ``rec_id`` whose partial (map-side) stage
collapses the copies inside each input split, so even a record delivered many
times never concentrates in one task.  Summing counts per ``(context, focus)``
is a second partial/final aggregate; a hot pair is combined map-side too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosim.functions.records import is_valid_record, record_problem

RECORD_COLUMNS = ("rec_id", "batch_id", "context", "focus", "count", "observed_at", "loaded_at")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``rec_id``; all columns kept, invalid values included."""
    return records.dropDuplicates(["rec_id"])


def valid_records(records: DataFrame) -> DataFrame:
    """Valid records, one per ``rec_id``.

    The filter runs before the de-duplication (copies agree on validity), so it
    is pushed into the Parquet scan.
    """
    return dedupe_records(records.where(is_valid_record()))


def invalid_records(records: DataFrame) -> DataFrame:
    """``(rec_id, batch_id, reason)`` for each distinct record that breaks a rule."""
    flagged = records.select("rec_id", "batch_id", record_problem().alias("reason"))
    return dedupe_records(flagged.where(F.col("reason").isNotNull()))


def pair_counts(valid: DataFrame) -> DataFrame:
    """``c(x, y)``: summed count per (context, focus) of valid, de-duplicated records."""
    return valid.groupBy("context", "focus").agg(F.sum("count").alias("count"))
