"""Validity rules for delivered pair records.

A record can enter a graph build when its focus is a non-empty string and its
count is at least 1.  Copies of a record share its ``rec_id`` and carry equal
values, so validity never differs between copies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a record is refused, in the order they are checked.
REASONS = ("null_focus", "empty_focus", "null_count", "negative_count", "zero_count")


def record_problem(focus: Column | None = None, count: Column | None = None) -> Column:
    """The first rule a record breaks, or null for a valid record."""
    focus = F.col("focus") if focus is None else focus
    count = F.col("count") if count is None else count
    return (
        F.when(focus.isNull(), F.lit("null_focus"))
        .when(focus == "", F.lit("empty_focus"))
        .when(count.isNull(), F.lit("null_count"))
        .when(count < 0, F.lit("negative_count"))
        .when(count == 0, F.lit("zero_count"))
    )


def is_valid_record(focus: Column | None = None, count: Column | None = None) -> Column:
    focus = F.col("focus") if focus is None else focus
    count = F.col("count") if count is None else count
    return focus.isNotNull() & (focus != "") & count.isNotNull() & (count >= 1)
