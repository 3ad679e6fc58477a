"""Dense 0-based ids in sort order, computed without a single-task window.

The distinct values are range-partitioned and sorted (a distributed sort),
tagged with their partition and position, and cut from their lineage with a
reliable checkpoint: range bounds come from sampling, so the numbering must be
read from one materialised copy.  Each partition's offset is the running total
of the sizes of the partitions before it, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosim.session import checkpoint_root


def dense_ids(values: DataFrame, column: str, id_column: str = "id") -> DataFrame:
    """``(column, id_column)``: each distinct value of ``column`` with its rank from 0.

    Strings are ordered by code point (Spark compares UTF-8 bytes, which orders
    code points the same way).
    """
    checkpoint_root(values.sparkSession)  # fail early with a clear message
    ordered = values.select(column).distinct().orderBy(column)
    tagged = ordered.select(
        column,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local_pos = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        column, (F.col("_offset") + local_pos).alias(id_column)
    )
