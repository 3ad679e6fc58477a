"""Find and replace stretches of text with DataFrame functions only.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Matches of one text are numbered in blocks, as appending to one long array copies it each time.
BLOCK = 128


def matches(text: Column, pattern: str, before: int = 0, needs: str = "[0-9]") -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as an array of
    ``(start, end, value, before)``.

    ``before`` is up to that many characters in front of the match, reaching back over
    one earlier match at most.  ``needs`` is a quickly found part that every match holds.
    ``pattern`` must not hold capturing groups and not match the empty string.
    """
    # Gap and match tile the text, so running lengths are positions.  \G keeps the
    # scan linear: nothing is tried again after the last match.
    tiled = F.lit(rf"\G(?s:(.*?))({pattern})")
    found = F.arrays_zip(
        F.regexp_extract_all(text, tiled, F.lit(1)).alias("gap"), F.regexp_extract_all(text, tiled, F.lit(2)).alias("value")
    )
    row_type = "struct<start:bigint,end:bigint,value:string,before:string>"
    empty = F.array().cast(f"array<{row_type}>")

    def add(s: Column, m: Column) -> Column:
        start = s["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        front = F.right(F.concat(s["last"], m["gap"]), F.lit(before))
        row = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"), front.alias("before"))
        return F.struct(
            end.alias("at"), F.right(m["value"], F.lit(before)).alias("last"), F.array_append(s["rows"], row).alias("rows")
        )

    def add_block(s: Column, block: Column) -> Column:
        fresh = F.struct(s["at"].alias("at"), s["last"].alias("last"), empty.alias("rows"))
        done = F.aggregate(block, fresh, add)
        # An array of one holds the finished block, so that it is worked out once.
        return F.transform(
            F.array(done),
            lambda d: F.struct(d["at"].alias("at"), d["last"].alias("last"), F.array_append(s["blocks"], d["rows"]).alias("blocks")),
        )[0]

    start = F.struct(
        F.lit(0).cast("bigint").alias("at"), F.lit("").alias("last"), F.array().cast(f"array<array<{row_type}>>").alias("blocks")
    )
    blocks = lambda f: F.transform(F.sequence(F.lit(1), F.greatest(F.size(f), F.lit(1)), F.lit(BLOCK)), lambda k: F.slice(f, k, BLOCK))
    numbered = F.transform(F.array(found), lambda f: F.aggregate(blocks(f), start, add_block, lambda s: F.flatten(s["blocks"])))[0]
    # Most texts hold no match; plain searches tell so at a fraction of the cost.
    return F.when(text.rlike(needs) & text.rlike(pattern), numbered).otherwise(empty)


def text_hash() -> Column:
    return F.xxhash64("text")


def replace_spans(documents: DataFrame, spans: DataFrame, replacement: str) -> DataFrame:
    """``documents`` with the text of each span replaced; ``n_chars``, if there, follows.

    ``spans`` has ``doc_id, text_hash, start, end``, the hash as :func:`text_hash` gives
    it, and must not overlap within a text; equal spans count once.  So rows that share
    a null or repeated ``doc_id`` only get the spans of their own text.  Documents
    without spans and null texts stay as they are.
    """
    by_document = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (text_hash() == F.col("_hash"))
    joined = documents.join(by_document, same, "left")
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def keep(s: Column, x: Column) -> Column:
        kept = F.substring(F.col("text"), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        return F.struct(x["end"].alias("at"), F.concat(s["out"], kept, F.lit(replacement)).alias("out"))

    cut = F.aggregate(
        "_spans", state, keep,
        lambda s: F.concat(s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))),
    )
    out = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(length))
    return out.select(documents.columns)
