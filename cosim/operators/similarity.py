"""Pair scores from shared contexts (relative L1 with a pruning error term).

Two sources ``i < j`` that point at a common kept destination are compared on
their out-weights.  With ``r`` the kept and ``d`` the discarded out-mass:

    overlap    = sum over shared destinations of min(|w_i|, |w_j|) where signs agree
    shared     = -2 * overlap                     (<= 0)
    tot        = r(i) + r(j) + d(i) + d(j)
    distance   = (shared + tot) / tot
    similarity = 2 * overlap / tot                (= 1 - distance)
    error      = (d(i) + d(j)) / tot

``tot = 0`` gives null.  The similarity of the unpruned graph lies between
``similarity`` and ``similarity + 2 * error``.

Only shared contexts are visited: the work is the number of (destination,
source pair) rows, never the square of the vertex count.  Pairs are formed and
summed up by the numbers of their sources; each source's name, ``r`` and ``d`` are
sent once to every task that needs them, so scored pairs are never moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosim.operators.numbering import dense_ids

# Destinations with more in-edges than this are split into blocks before the
# self-join so that no task pairs up more than about BLOCK**2 edges.
BLOCK = 1024
# Pair rows one join task should produce; the join is partitioned by its output
# size, which Spark's adaptive execution cannot see (it sizes by input bytes).
# Fewer rows mean more blocks of sources, and every edge is sent to each of them;
# the sums of this many pairs take about 600 MB.
ROWS_PER_TASK = 6_000_000
# Rows of shared contexts that a cell may have for each pair it has room for.
ROWS_PER_PAIR = 5
# Sources by which the share of different pairs is judged.
LOOKED_AT = 100
# Sources a block may have when their names and masses are sent to its cells.
SOURCES_PER_BLOCK = 500_000


def _pair_rows(degree: DataFrame) -> float:
    """Σ n(n-1)/2 over destinations of in-degree n; one number reaches the driver."""
    n = F.col("_n").cast("double")
    return degree.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0.0


def pairing_partitions(degree: DataFrame) -> int:
    """Partitions for the self-join: its exact row count divided by :data:`ROWS_PER_TASK`."""
    rows = _pair_rows(degree)
    base = degree.sparkSession.sparkContext.defaultParallelism
    return int(max(base, math.ceil(rows / ROWS_PER_TASK)))


def overlap_term(w_i: Column, w_j: Column) -> Column:
    """min(|w_i|, |w_j|) when the signs agree, else 0."""
    return F.when(F.signum(w_i) == F.signum(w_j), F.least(F.abs(w_i), F.abs(w_j))).otherwise(
        F.lit(0.0)
    )


def _sides(edges: DataFrame, payload: list[str]):
    left = edges.select(
        "dst", *(F.col(c).alias(f"l_{c}") for c in ["src", "weight", *payload])
    )
    right = edges.select(
        "dst", *(F.col(c).alias(f"r_{c}") for c in ["src", "weight", *payload])
    )
    return left, right


def _oriented(payload: list[str]) -> list[Column]:
    """Name the two sides i (smaller source) and j."""
    swap = F.col("l_src") > F.col("r_src")
    cols = []
    for name, suffix in [("src", ""), ("weight", "w")] + [(p, p) for p in payload]:
        a, b = F.col(f"l_{name}"), F.col(f"r_{name}")
        out_i = "i" if name == "src" else f"{suffix}_i"
        out_j = "j" if name == "src" else f"{suffix}_j"
        cols.append(F.when(swap, b).otherwise(a).alias(out_i))
        cols.append(F.when(swap, a).otherwise(b).alias(out_j))
    return cols


def shared_context_pairs(
    edges: DataFrame, payload: list[str] | None = None, max_in_degree: int | None = None
) -> DataFrame:
    """``(dst, i, j, w_i, w_j, <payload>_i, <payload>_j)`` for every two sources
    ``i < j`` with an edge to the same ``dst``.

    ``max_in_degree`` is a known bound on in-degrees (the cap of cap mode).  When
    it is at most :data:`BLOCK` this is a plain equi-join on ``dst`` with the
    residual ``i < j``.  Otherwise a destination of in-degree ``n`` is split into
    ``b = ceil(n / BLOCK)`` hash blocks of its sources and each of the
    ``b(b+1)/2`` block pairs is its own join key, so the quadratic pairing of a
    hot context is spread over many tasks instead of one.
    """
    payload = payload or []
    degree = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("_n"))
    parts = pairing_partitions(degree)
    if max_in_degree is not None and max_in_degree <= BLOCK:
        left, right = _sides(edges, payload)
        left, right = left.repartition(parts, "dst"), right.repartition(parts, "dst")
        joined = left.join(right, "dst").where(F.col("l_src") < F.col("r_src"))
        return joined.select(
            "dst",
            F.col("l_src").alias("i"),
            F.col("r_src").alias("j"),
            F.col("l_weight").alias("w_i"),
            F.col("r_weight").alias("w_j"),
            *[F.col(f"l_{p}").alias(f"{p}_i") for p in payload],
            *[F.col(f"r_{p}").alias(f"{p}_j") for p in payload],
        )

    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(BLOCK))).cast("int")
    tagged = (
        edges.join(degree, "dst")
        .withColumn("_b", blocks)
        .withColumn("_blk", F.pmod(F.xxhash64(F.col("src")), F.col("_b")).cast("int"))
    )
    left, right = _sides(tagged, payload + ["_blk", "_b"])
    # Left copy of block x goes to keys (x, y) for y >= x; right copy of block y to (x, y) for x <= y.
    left = left.withColumn("_x", F.col("l__blk")).withColumn(
        "_y", F.explode(F.sequence(F.col("l__blk"), F.col("l__b") - 1))
    )
    right = right.withColumn("_y", F.col("r__blk")).withColumn(
        "_x", F.explode(F.sequence(F.lit(0), F.col("r__blk")))
    )
    key = ["dst", "_x", "_y"]
    left, right = left.repartition(parts, *key), right.repartition(parts, *key)
    joined = left.join(right, key).where(
        (F.col("_x") < F.col("_y")) | (F.col("l_src") < F.col("r_src"))
    )
    return joined.select("dst", *_oriented(payload)).drop("_blk_i", "_blk_j", "_b_i", "_b_j")


def _distinct_share(edges: DataFrame) -> float:
    """Different pairs for each row of shared contexts, as about :data:`LOOKED_AT` sources have them.

    It only decides how many cells there are, not what is in them.
    """
    sources = edges.agg(F.approx_count_distinct("src")).first()[0]
    picked = F.pmod(F.xxhash64("src"), F.lit(max(1, sources // LOOKED_AT))) == 0
    some = F.broadcast(edges.where(picked).select(F.col("src").alias("one"), "dst"))
    of_pair = edges.join(some, "dst").where("src != one").groupBy("one", "src").agg(F.count(F.lit(1)).alias("rows"))
    pairs, rows = of_pair.agg(F.count(F.lit(1)), F.sum("rows")).first()
    return pairs / rows if rows else 1.0


def block_count(edges: DataFrame) -> int:
    """Blocks of sources, any two of which have about :data:`ROWS_PER_TASK` different pairs.

    Sources that share many contexts have a row for each, but one sum: their cells may
    hold up to :data:`ROWS_PER_PAIR` times as many rows, so edges are sent to fewer of them.
    """
    rows = _pair_rows(edges.groupBy("dst").agg(F.count(F.lit(1)).alias("_n")))
    cells = rows / ROWS_PER_TASK
    base = edges.sparkSession.sparkContext.defaultParallelism
    if cells > base:
        cells *= max(_distinct_share(edges), 1 / ROWS_PER_PAIR)
    return math.ceil((math.sqrt(8 * max(base, math.ceil(cells)) + 1) - 1) / 2)


def _cell(a: Column, b: Column) -> Column:
    """Number of the cell of blocks ``a <= b``."""
    return (b * (b + 1) / 2 + a).cast("int").alias("cell")


def pairs_in_cells(
    edges: DataFrame, payload: list[str] | None = None, blocks: int | None = None, marked: str | None = None
) -> DataFrame:
    """The rows of :func:`shared_context_pairs` without ``dst``, dealt out so that all
    rows of a pair lie in one partition.

    Sources are dealt into blocks, and each two blocks form a ``cell``.  A destination
    sends every cell the list of its sources there, not their pairs: these are formed
    where they are summed up, so ``groupBy("cell", "i", "j")`` moves no row.  The number
    of blocks follows the number of pairs, which bounds both lists and cells.  With
    ``blocks`` given, sources are numbers and dealt in turn.

    ``marked`` names a boolean column that is the same on all edges of a source: only
    pairs with at least one marked source are formed.
    """
    payload = [*(payload or []), *([marked] if marked else [])]
    numbered = blocks is not None
    blocks = blocks or block_count(edges)
    block = F.pmod(F.col("src") if numbered else F.xxhash64("src"), F.lit(blocks)).cast("int")
    own = edges.select("dst", block.alias("_a"), (F.floor(F.col("src") / blocks).cast("int").alias("src") if numbered else "src"), "weight", *payload)
    names = ["src", "weight", *payload]
    lists = own.repartition("dst").groupBy("dst", "_a").agg(F.collect_list(F.struct(*names)).alias("_one"))
    # An array for each column takes a third of the room that an array of rows does.
    lists = lists.select("dst", "_a", *[F.col("_one")[c].alias(f"one_{c}") for c in names])
    both = lists.join(lists.toDF("dst", "_b", *[f"other_{c}" for c in names]), "dst").where("_a <= _b")
    dealt = both.select(
        _cell(F.col("_a"), F.col("_b")), "_a", "_b", *[f"{side}_{c}" for side in ("one", "other") for c in names]
    ).repartitionById(blocks * (blocks + 1) // 2, "cell")
    dealt = dealt.select("cell", "_a", "_b", *[F.arrays_zip(*[f"{side}_{c}" for c in names]).alias(f"_{side}") for side in ("one", "other")])
    others = F.col("_other")
    if marked:
        dealt = dealt.withColumn("_marked", F.filter("_other", lambda edge: edge[f"other_{marked}"]))
        others = F.when(F.col(f"l_{marked}"), others).otherwise(F.col("_marked"))
    left = dealt.select("cell", "_a", "_b", "_other", *(["_marked"] if marked else []), F.inline("_one").alias(*[f"l_{c}" for c in names]))
    rows = left.select("cell", "_a", "_b", *[f"l_{c}" for c in names], F.inline(others).alias(*[f"r_{c}" for c in names]))
    rows = rows.where("_a < _b or l_src < r_src")
    if numbered:
        rows = rows.withColumns({
            side: F.col(side).cast("bigint") * blocks + F.col(of) for side, of in (("l_src", "_a"), ("r_src", "_b"))
        })
    return rows.select("cell", *_oriented(payload))


def attach_masses(kept: DataFrame, masses: DataFrame) -> DataFrame:
    """Kept edges with their source's ``kept`` and ``discarded`` mass."""
    m = masses.select(F.col("id").alias("src"), F.col("kept").alias("r"), F.col("discarded").alias("d"))
    return kept.join(m, "src")


def pair_terms(pairs: DataFrame) -> DataFrame:
    """``(i, j, overlap, shared, kept_i, kept_j, discarded_i, discarded_j)``.

    The masses are functions of ``i`` and ``j``, so ``max`` just carries them
    through the partial/final aggregation by pair.
    """
    return pairs.groupBy("i", "j").agg(
        F.sum(overlap_term(F.col("w_i"), F.col("w_j"))).alias("overlap"),
        F.max("r_i").alias("kept_i"),
        F.max("r_j").alias("kept_j"),
        F.max("d_i").alias("discarded_i"),
        F.max("d_j").alias("discarded_j"),
    ).withColumn("shared", -2.0 * F.col("overlap"))


def _tot() -> Column:
    return F.col("kept_i") + F.col("kept_j") + F.col("discarded_i") + F.col("discarded_j")


def relative_l1(terms: DataFrame) -> DataFrame:
    """``(i, j, distance, error)``."""
    tot = _tot()
    return terms.select(
        "i",
        "j",
        F.try_divide(F.col("shared") + tot, tot).alias("distance"),
        F.try_divide(F.col("discarded_i") + F.col("discarded_j"), tot).alias("error"),
    )


def scores(terms: DataFrame) -> DataFrame:
    """``(i, j, similarity, error)``."""
    tot = _tot()
    return terms.select(
        "i",
        "j",
        F.try_divide(2.0 * F.col("overlap"), tot).alias("similarity"),
        F.try_divide(F.col("discarded_i") + F.col("discarded_j"), tot).alias("error"),
    )


def _overlaps(edges: DataFrame, sources: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """``(id_i, id_j, overlap, <column>_i, <column>_j)`` of every two sources with a common
    destination; ``sources`` holds each source once: ``id`` and any further columns.

    An edge carries only the number of its source into the cells.  What belongs to the
    source goes there once and is joined to the summed pairs, which stay where they are.
    """
    numbers = dense_ids(sources, "id", "number")
    blocks = max(block_count(edges), math.ceil(numbers.count() / SOURCES_PER_BLOCK))
    marked = None
    known = numbers.withColumnRenamed("id", "src")
    if touched is not None:
        marked = "touched"
        known = known.join(touched.toDF("src").withColumn(marked, F.lit(True)), "src", "left").fillna(False, [marked])
    edges = edges.join(known, "src").select("dst", F.col("number").alias("src"), "weight", *([marked] if marked else []))
    sums = pairs_in_cells(edges, blocks=blocks, marked=marked).groupBy("cell", "i", "j").agg(
        F.sum(overlap_term(F.col("w_i"), F.col("w_j"))).alias("overlap")
    )
    own, other = F.col("number") % blocks, F.col("other")
    sent = sources.join(numbers, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        _cell(F.least(own, other), F.greatest(own, other)), "number", *sources.columns
    ).repartitionById(blocks * (blocks + 1) // 2, "cell")
    for side in ("i", "j"):
        of_side = sent.toDF("cell", side, *[f"{c}_{side}" for c in sources.columns])
        sums = sums.join(of_side.hint("shuffle_hash"), ["cell", side])
    return sums.drop("cell", "i", "j")


def score_pruned(kept: DataFrame, masses: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Pair terms of a pruned graph: kept edges plus ``(id, kept, discarded)``, once per source.

    With ``touched``, distinct sources in its one column, only pairs with at least one of them are formed.
    """
    sums = _overlaps(kept, masses.where("id is not null").select("id", "kept", "discarded"), touched)
    return sums.select(
        F.col("id_i").alias("i"), F.col("id_j").alias("j"), "overlap", "kept_i", "kept_j", "discarded_i", "discarded_j",
        (-2.0 * F.col("overlap")).alias("shared"),
    )


def symmetric(sim: DataFrame) -> DataFrame:
    """Each pair in both directions: ``(src, dst, weight)``."""
    return sim.select(
        F.inline(
            F.array(
                F.struct(F.col("i").alias("src"), F.col("j").alias("dst"), F.col("similarity").alias("weight")),
                F.struct(F.col("j").alias("src"), F.col("i").alias("dst"), F.col("similarity").alias("weight")),
            )
        )
    )


def exact_similarity(edges: DataFrame) -> DataFrame:
    """Unpruned similarity of normalised out-weights: ``(i, j, similarity)`` with
    similarity = sum over common destinations of min(w_i, w_j)."""
    sources = edges.select(F.col("src").alias("id")).where("id is not null").distinct()
    return _overlaps(edges, sources).select(F.col("id_i").alias("i"), F.col("id_j").alias("j"), F.col("overlap").alias("similarity"))


def exact_similarity_of(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``(i, j, shared_contexts, similarity)`` for the distinct ``(i, j)`` of ``pairs`` alone.

    Each pair lists the destinations of whichever source has fewer and looks them
    up at the other, so no other pair is formed.  Pairs without a common
    destination score 0; both values are null where a source has no edges.
    ``edges`` is read several times and holds each ``(src, dst)`` once.
    """
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
    sized = (
        pairs.select("i", "j").distinct()
        .join(degrees.select(F.col("src").alias("i"), F.col("_n").alias("_n_i")), "i", "left")
        .join(degrees.select(F.col("src").alias("j"), F.col("_n").alias("_n_j")), "j", "left")
    )
    swap = F.col("_n_j") < F.col("_n_i")
    common = (
        sized.where("_n_i is not null and _n_j is not null")
        .select("i", "j", F.when(swap, F.col("j")).otherwise(F.col("i")).alias("_few"),
                F.when(swap, F.col("i")).otherwise(F.col("j")).alias("_many"))
        .join(edges.select(F.col("src").alias("_few"), "dst", F.col("weight").alias("_w")), "_few")
        .join(edges.select(F.col("src").alias("_many"), "dst", F.col("weight").alias("_v")), ["_many", "dst"])
        .groupBy("i", "j")
        .agg(F.count(F.lit(1)).alias("_shared"), F.sum(overlap_term(F.col("_w"), F.col("_v"))).alias("_sum"))
    )
    known = F.col("_n_i").isNotNull() & F.col("_n_j").isNotNull()
    return sized.join(common, ["i", "j"], "left").select(
        "i",
        "j",
        F.when(known, F.coalesce("_shared", F.lit(0))).cast("bigint").alias("shared_contexts"),
        F.when(known, F.coalesce("_sum", F.lit(0.0))).alias("similarity"),
    )


def label_pairs(sim: DataFrame, vertices: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ids ``i, j`` by labels ``label_i, label_j`` (vertices: ``id, label``)."""
    v = vertices.select("id", "label")
    return (
        sim.join(v.select(F.col("id").alias("i"), F.col("label").alias("label_i")), "i")
        .join(v.select(F.col("id").alias("j"), F.col("label").alias("label_j")), "j")
        .select("label_i", "label_j", *columns)
    )
