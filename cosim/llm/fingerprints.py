"""SimHash fingerprints of documents and a search for near ones.

Each word votes on 64 bits with its hash, weighted by its length, since long words
tell more.  Similar texts get fingerprints that differ in few bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
BLOCKS = 6


def simhash(documents: DataFrame, *carried: str) -> DataFrame:
    """``(doc_id, *carried, fingerprint)`` for every distinct combination.

    Votes are summed two bits to a long.  Words are cut at ASCII white space, A-Z
    in lower case.  Texts without words, empty and null texts have fingerprint 0;
    equal texts have equal fingerprints.
    """
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(text, r"[\x20\x09-\x0D]+")
    keys = ["doc_id", *carried]
    votes = documents.select(*keys, F.xxhash64("text").alias("_text"), F.explode(words).alias("_word")).select(
        *keys,
        "_text",
        F.xxhash64("_word").alias("_h"),
        # An empty string stands before leading and after trailing white space.
        F.least(F.length("_word"), F.lit(12)).cast("long").alias("_w"),
    )
    pair = F.lit((1 << 32) | 1)
    sums = [
        F.sum(F.col("_w") * F.shiftrightunsigned("_h", i).bitwiseAND(pair)).alias(f"_{i}") for i in range(BITS // 2)
    ]
    counted = votes.groupBy(*keys, "_text").agg(F.sum("_w").alias("_total"), *sums)

    def bit(i: int) -> Column:
        lane = F.col(f"_{i % 32}")
        lane = F.shiftrightunsigned(lane, 32) if i >= 32 else lane.bitwiseAND(F.lit((1 << 32) - 1))
        return F.shiftleft((2 * lane > F.col("_total")).cast("long"), i)

    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS))).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """Sixteen hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """``(query, fingerprint, distance)``: all distinct fingerprints at most ``radius`` bits from each query.

    Both tables have a column ``fingerprint``.  The bits are cut into blocks.  With
    at most ``radius`` differing bits, some set of ``BLOCKS - radius`` blocks is
    equal; there is one table for each such set, keyed by the bits of its blocks.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius has to lie between 0 and {BLOCKS - 1}")
    edges = [BITS * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(BLOCKS)]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - radius)]
    tables = F.posexplode(F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])).alias("_table", "_mask")

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        each = rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return each.select(name, tables).select(name, "_table", F.col(name).bitwiseAND(F.col("_mask")).alias("_key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    near = keyed(queries, "query").join(keyed(fingerprints, "fingerprint"), ["_table", "_key"]).where(distance <= radius)
    return near.select("query", "fingerprint", distance.alias("distance")).distinct()
