"""Exact similarity self-join of documents on word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
whole percentage.  The join is size-aware:

* Equal sets are collapsed first, so copies cost one row.
* Small sets (light) list every subset that a partner must contain.  Sets with
  a subset in common link without further checks.
* Large sets (heavy) meet in inverted lists of their first n-grams in a global
  order that puts frequent n-grams last.  A parity sketch, whose differing bits
  never exceed the symmetric difference, rules pairs out; the rest are grouped,
  and overlaps are counted by scanning the inverted lists of each group.
* The boundary between both is the size that costs least, given how long the
  lists of this corpus are.

Links are found as spanning forests: two documents are connected by them
exactly when they are connected by links, and no group writes all its pairs.
Long lists and large groups are split into blocks that meet pairwise in
separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.llm.groups import Forest, releasing, small_batches, whole_groups
from cosim.llm.shingles import shingle_sets
from cosim.operators.components import connected_components
from cosim.session import fresh_dir
from cosim.sources import storage
from cosim.sources.tables import read_table

SKETCH_WORDS = 16
BUCKET_BITS = 18
SMALL = 13  # sizes for which a profile keeps the whole set
# A sketch of b bits tells sets apart while their allowed difference is well below
# b / 2, so sets over LARGE are compared again with wide sketches.
WIDE_WORDS = 256
LARGE = 1_000
BLOCK_ROWS = 1024
ID_BITS = 1 << 23
BLOCK_SHINGLES = 1 << 19

_PROFILE = "doc_id long, n long, set_a long, set_b long, sketch binary, wide binary, prefix array<long>, small array<long>"


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(_signed(values)))


def _bucket_counts(texts: DataFrame, width: int) -> DataFrame:
    """``(bucket, n)``: in how many sets the n-grams of each hash bucket lie."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, hashes in shingle_sets(batch.column("text"), width):
                total += np.bincount((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _frequent_buckets(texts: DataFrame, width: int) -> np.ndarray:
    """Flags of the buckets with over four times the mean count: the same small
    array for any corpus.  It only orders n-grams, so results don't depend on it."""
    counts = _bucket_counts(texts, width).checkpoint()
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / (1 << BUCKET_BITS)
    flags = np.zeros(1 << BUCKET_BITS, dtype=bool)
    flags[[r[0] for r in counts.where(F.col("n") > 4 * mean + 8).select("bucket").collect()]] = True
    return flags


def _ordered(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Element numbers that sort frequent n-grams last."""
    late = frequent[(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    return (hashes >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))


def _parity(rows: np.ndarray, elements: np.ndarray, n: int, words: int) -> np.ndarray:
    """For each of ``n`` sets, whether it holds an odd number of elements of each class."""
    sketches = np.full(n, None, dtype=object)
    step = max(1, (1 << 22) // (64 * words))
    for first in range(0, n, step):
        last = min(first + step, n)
        a, b = np.searchsorted(rows, [first, last])
        at = (rows[a:b] - first) * 64 * words + (elements[a:b] % np.uint64(64 * words)).astype(np.int64)
        bits = np.packbits((np.bincount(at, minlength=(last - first) * 64 * words) & 1).astype(np.uint8))
        sketches[first:last] = [row.tobytes() for row in bits.reshape(last - first, 8 * words)]
    return sketches


def _profiles(texts: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, bounds, hashes in shingle_sets(batch.column("text"), width):
                n = np.diff(bounds)
                rows = np.repeat(np.arange(len(n)), n)
                elements = _ordered(hashes, frequent)
                elements = elements[np.lexsort((elements, rows))]
                place = np.arange(len(rows)) - bounds[rows]
                full = np.append(elements, np.uint64(0))
                at = np.minimum(bounds[:-1], len(elements))
                some = n > 0
                set_a = np.where(some, np.bitwise_xor.reduceat(full, at), 0)
                set_b = np.where(some, np.add.reduceat(full * np.uint64(0x94D049BB133111EB) >> np.uint64(3), at), 0)
                sketch = _parity(rows, elements, len(n), SKETCH_WORDS)
                large = np.flatnonzero(n > LARGE)
                own = n[rows] > LARGE
                wide = np.full(len(n), None, dtype=object)
                wide[large] = _parity(np.searchsorted(large, rows[own]), elements[own], len(large), WIDE_WORDS)
                prefix = n - -(-percent * n // 100) + 1
                early = place < prefix[rows]
                light = n[rows] <= SMALL
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(n)),
                        pa.array(n),
                        pa.array(_signed(set_a.astype(np.uint64))),
                        pa.array(_signed(set_b.astype(np.uint64))),
                        pa.array(sketch, pa.binary()),
                        pa.array(wide, pa.binary()),
                        _lists(elements[early], np.concatenate(([0], np.cumsum(np.minimum(prefix, n))))),
                        _lists(elements[light], np.concatenate(([0], np.cumsum(np.where(n <= SMALL, n, 0))))),
                    ],
                    ["doc_id", "n", "set_a", "set_b", "sketch", "wide", "prefix", "small"],
                )

    return texts.mapInArrow(lambda batches: releasing(profile(batches)), _PROFILE)


def _bit(column: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(column), F.lit(ID_BITS))


def _id_bits(ids: DataFrame) -> DataFrame:
    """``(_word, _bits)``: a bitmap of ``ID_BITS`` bits with the hashed bit of every
    ``doc_id`` set, in rows of 64 bits."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit().bitwiseAND(F.lit(63)).cast("int"))
    return ids.groupBy(F.shiftright(_bit(), 6).alias("_word")).agg(F.bit_or(one).alias("_bits")).checkpoint()


def _maybe_in(rows: DataFrame, bitmap: DataFrame, inside: bool) -> DataFrame:
    """Rows whose ``doc_id`` has its bit set, or not.

    All ids behind the bitmap have it, and a few others: enough to spare the rest
    a shuffle before an exact join.  The bitmap has at most ``ID_BITS / 64`` rows,
    so every executor can hold it.
    """
    marked = rows.withColumn("_word", F.shiftright(_bit(), 6)).join(F.broadcast(bitmap), "_word", "left")
    found = F.coalesce(F.getbit("_bits", _bit().bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == int(inside)
    return marked.where(found).select(rows.columns)


def _overlap(percent: int, a, b):
    """Least overlap of linked sets of sizes ``a`` and ``b``."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent) - F.lit(1e-9)).cast("long")


def _light_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets, by the subsets that linked partners share.

    A key names both sizes and a subset as large as their overlap must be.  A set
    of the smaller size then links with every other set under the key.
    """
    n = F.col("n")
    partners = F.sequence(F.ceil(n * percent / 100 - 1e-9).cast("long"), F.floor(n * 100 / percent + 1e-9).cast("long"))
    sized = sets.select("doc_id", "n", "set_a", "small", F.explode(partners).alias("m"))
    left_out = n - F.least(_overlap(percent, n, F.col("m")), n)
    subsets = F.when(left_out == 0, F.array("set_a")).otherwise(
        F.transform("small", lambda e: e.bitwiseXOR(F.col("set_a")))
    )
    keyed = sized.select(
        "doc_id", "n", F.least("n", "m").alias("lo"), F.greatest("n", "m").alias("hi"), F.explode(subsets).alias("part")
    )
    key = ["lo", "hi", "part"]
    pivots = (
        keyed.groupBy(key)
        .agg(F.min(F.when(F.col("n") == F.col("lo"), F.col("doc_id"))).alias("i"), F.count(F.lit(1)).alias("_k"))
        .where("_k > 1 and i is not null")
        .drop("_k")
    )
    return keyed.join(pivots, key).where("i <> doc_id").select("i", F.col("doc_id").alias("j"))


def _blocks(rows: DataFrame, keys: list[str], parts) -> DataFrame:
    """Deal each group's rows into blocks and repeat each block for every block
    that it meets; ``keys, lo, hi`` then name a bounded group."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    dealt = rows.withColumn("_parts", parts.cast("long")).withColumn(
        "_own", F.pmod(F.xxhash64("doc_id"), F.col("_parts"))
    )
    met = dealt.withColumn("_other", other)
    return (
        met.withColumn("lo", F.least("_own", "_other"))
        .withColumn("hi", F.greatest("_own", "_other"))
        .drop("_parts", "_own", "_other")
        .repartition(*keys, "lo", "hi")
        .sortWithinPartitions(*keys, "lo", "hi", "doc_id")
    )


def _edges(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["i", "j"])


def _sketch_links(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """``(i, j, large)``: forests of the pairs in each group that the sketches don't rule out.

    Pairs of two large sets have a forest of their own.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, [*keys, "lo", "hi"]):
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(ids))
            for large in (False, True):
                forest = Forest(len(ids))
                rows_left, step = np.flatnonzero(left > 1), 1
                while len(rows_left):
                    root = forest.flatten()
                    i = rows_left[root[rows_left] != root[rows_left + step]]
                    small, big = np.minimum(n[i], n[i + step]), np.maximum(n[i], n[i + step])
                    i = i[(small * 100 >= percent * big) & ((small > LARGE) == large)]
                    j = i + step
                    most = (n[i] + n[j]) * (100 - percent) // (100 + percent)
                    close = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64) <= most
                    for a, b in zip(i[close].tolist(), j[close].tolist()):
                        forest.join(a, b)
                    step += 1
                    rows_left = rows_left[left[rows_left] > step]
                yield _edges(ids, forest.links).append_column("large", pa.array([large] * len(forest.links), pa.bool_()))

    return rows.mapInArrow(link, "i long, j long, large boolean").distinct()


def _groups(links: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, family)``: the connected documents of ``links``."""
    ids = links.select(F.explode(F.array("i", "j")).alias("id")).distinct()
    return connected_components(ids, links, folder).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def _counted_links(rows: DataFrame, percent: int) -> DataFrame:
    """Forest of the links in each group, from exact overlaps.

    The inverted lists of a set's elements, laid end to end, hold each other set
    as often as both share an element.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["family", "lo", "hi"], rows=2_000):
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            lists = table["elements"].combine_chunks()
            values, at = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(n)))
            forest = Forest(len(ids))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                owner = np.repeat(np.arange(b - a), n[a:b])
                _, code, df = np.unique(values[at[a] : at[b]], return_inverse=True, return_counts=True)
                posting = owner[np.argsort(code, kind="stable")]
                start = np.concatenate(([0], np.cumsum(df)))
                for k in range(b - a - 1):
                    own = code[at[a + k] - at[a] : at[a + k + 1] - at[a]]
                    own = own[df[own] > 1]
                    sizes = df[own]
                    spots = np.repeat(start[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    shared = np.bincount(posting[spots], minlength=b - a)[k + 1 :]
                    linked = 100 * shared >= percent * (n[a + k] + n[a + k + 1 : b] - shared)
                    for j in np.flatnonzero(linked).tolist():
                        forest.join(a + k, a + k + 1 + j)
            yield _edges(ids, forest.links)

    return rows.mapInArrow(lambda batches: releasing(link(batches)), "i long, j long").distinct()


def _elements(texts: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, hashes in shingle_sets(batch.column("text"), width):
                part = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("family"), pa.array(np.diff(bounds)), _lists(hashes, bounds)],
                    ["doc_id", "family", "n", "elements"],
                )

    return texts.select("doc_id", "family", "text").mapInArrow(
        lambda batches: releasing(sets(batches)), "doc_id long, family long, n long, elements array<long>"
    )


def _one_left_out(percent: int) -> int:
    """Largest size up to which linked sets miss at most one n-gram of each other."""
    size = 1
    while size < SMALL:
        n = size + 1
        least = -(-percent * n // 100)
        if n - -(-percent * (n + least) // (100 + percent)) > 1:
            break
        size = n
    return size


def _light_boundary(lists: DataFrame, percent: int) -> int:
    """Largest size whose sets are cheaper to list by subsets than to scan for.

    Listing costs about two subsets for each n-gram, scanning the lengths of the
    set's inverted lists.  One row for each small size is compared.
    """
    most = _one_left_out(percent)
    scans = {r["n"]: r["scanned"] / r["sets"] for r in lists.where(F.col("n") <= most).groupBy("n").agg(
        F.sum("length").alias("scanned"), F.approx_count_distinct("doc_id").alias("sets")).collect()}
    return max([min(5, most), *(n for n, cost in scans.items() if cost >= 2 * n)])


def ngram_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every distinct non-null ``doc_id``.

    ``component_id`` is the smallest id reachable by links.  A null or blank text
    has no n-grams and stays alone; a text of fewer than ``width`` words is one
    n-gram.  Equal rows count once; ``doc_id`` should otherwise be unique.
    ``percent`` has to be at least 80 and at most 100.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent has to lie between 80 and 100")
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with small_batches(spark):
        return _components(texts, width, percent)


def _components(texts: DataFrame, width: int, percent: int) -> DataFrame:
    spark = texts.sparkSession
    folder = fresh_dir(spark, "ngram-join")
    _profiles(texts, width, percent, _frequent_buckets(texts, width)).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    same = ["set_a", "set_b", "n"]
    first = profiles.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("rep"))
    members = (
        profiles.groupBy("doc_id").agg(F.max(F.struct("n", "set_a", "set_b")).alias("s")).select("doc_id", "s.*")
        .join(first, same, "left").select("doc_id", "n", F.coalesce("rep", "doc_id").alias("rep"))
    )
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    copies = _id_bits(members.where("n = 0 or rep <> doc_id"))
    firsts = members.where("n > 0 and rep = doc_id").select("doc_id")
    sets = _maybe_in(profiles, copies, False).unionByName(
        _maybe_in(profiles, copies, True).join(firsts, "doc_id", "left_semi")
    )

    postings = sets.select("doc_id", "n", F.explode("prefix").alias("key"))
    lengths = postings.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    postings.join(lengths, "key").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    light = _light_boundary(lists, percent)
    heavy = lists.where(F.col("n") * 100 >= percent * (light + 1))
    sketched = heavy.join(profiles.select("doc_id", "sketch"), "doc_id")
    listed = _blocks(sketched, ["key"], F.ceil(F.col("length") / BLOCK_ROWS))
    _sketch_links(listed, ["key"], percent).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    coarse = _groups(near.where("large"), f"{folder}/coarse")
    sizes = coarse.groupBy("family").agg(F.count(F.lit(1)).alias("length"))
    wide = coarse.join(sizes, "family").join(
        profiles.where("wide is not null").select("doc_id", "n", F.col("wide").alias("sketch")), "doc_id"
    )
    refined = _sketch_links(_blocks(wide, ["family"], F.ceil(F.col("length") / BLOCK_ROWS)), ["family"], percent)
    refined.write.parquet(f"{folder}/refined")
    families = _groups(near.where("not large").unionByName(spark.read.parquet(f"{folder}/refined")), f"{folder}/families")
    weights = families.join(members.select("doc_id", "n"), "doc_id").groupBy("family").agg(F.sum("n").alias("total"))
    grouped_texts = _maybe_in(texts, _id_bits(families), True).join(families, "doc_id")
    elements = _elements(grouped_texts, width).join(weights, "family")
    heavy_links = _counted_links(
        _blocks(elements, ["family"], F.ceil(F.col("total") / BLOCK_SHINGLES)), percent
    )
    light_links = _light_links(sets.where(F.col("n") <= light), percent)
    heavy_links.unionByName(light_links).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    linked = links.select(F.explode(F.array("i", "j")).alias("id")).distinct()
    components = connected_components(linked, links, f"{folder}/components")
    out = members.join(components, F.col("rep") == F.col("id"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep").alias("component_id")
    )
    out.write.parquet(f"{folder}/result")
    for name in ("profiles", "members", "lists", "near", "coarse", "refined", "families", "links", "components"):
        storage.delete_own(spark, f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/result")


def keep_one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that link, directly or through others, with a
    document of a smaller ``doc_id``.  Rows without a ``doc_id`` stay."""
    components = ngram_components(documents, width, percent)
    gone = components.where("component_id <> doc_id").select("doc_id")
    # Most documents stay, and the bitmap tells so of nearly all of them without a shuffle.
    bits = _id_bits(gone)
    maybe = _maybe_in(documents, bits, True).join(gone, "doc_id", "left_anti").select(documents.columns)
    return _maybe_in(documents, bits, False).unionByName(maybe)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents: 85 % of their distinct 4-word runs in common."""
    return ngram_components(read_table(spark, data_dir, "documents", "doc_id", "text"), 4, 85)
