"""Mix documents of several sources to target weights.

Every document gets a random but repeatable key.  Within each source, documents
are taken in key order until the source's token budget is reached, to the word;
a source whose budget exceeds its size is repeated.  So a source needs one key, at
which it is cut, and each document only compares its own.  The cut is found from one
total for each range of keys and running sums inside a single range, so a source of
any size spreads over many tasks and no text is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosim.session import materialize
from cosim.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = [5.0, 2.0, 1.0]
# Sources, one short row each, that are sent to every task.
HELD_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: int) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` for each source.

    Sources by code point, null last, take ``weights`` in turn and divide ``share``
    times the total size.  No target exceeds ``most_epochs`` times its source; what
    is left over goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    cap = (F.col("source_size") * most_epochs).cast("double")
    # Sources reach their caps in the order of cap / weight as the level rises.
    before = Window.orderBy("_full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("_full", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    levels = weighted.withColumn("_full", cap / F.col("_w")).withColumn(
        "_level",
        (F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        / F.sum("_w").over(after),
    )
    level = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(cap, F.coalesce(level, F.col("_full")) * F.col("_w")).alias("target"))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _cuts(sized: DataFrame, weights: list[float], share: float, most_epochs: int) -> DataFrame:
    """``(source, source_size, target, epochs, cut, cut_words)`` from rows ``(source, key, size)``.

    Documents with a key below ``cut`` are taken once more than ``epochs`` times, and of
    those at the cut another ``cut_words`` words each.
    """
    ranged = sized.withColumn("range", F.shiftright("key", 52))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs)
    budget = F.floor(F.col("target") + 1e-6)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    targets = materialize(
        targets.withColumn("epochs", epochs.cast("long")).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    )

    def reached(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source at which ``rest`` runs out, with ``rest`` as it is left there."""
        ending = F.sum("words").over(Window.partitionBy("source").orderBy(order))
        return rows.withColumn("ending", ending).where((F.col("rest") < F.col("ending")) & (F.col("rest") >= F.col("ending") - F.col("words"))).withColumn(
            "rest", F.col("rest") - F.col("ending") + F.col("words")
        )

    same = lambda rows, other: F.col(f"{rows}.source").eqNullSafe(F.col(f"{other}.source"))
    ends = reached(
        ranges.alias("r").join(targets.where("rest > 0").alias("t"), same("r", "t")).select("r.*", "rest"), "range"
    ).select("source", "range", "rest")
    inside = ranged.alias("d").join(ends.alias("e"), same("d", "e") & (F.col("d.range") == F.col("e.range")))
    keys = inside.groupBy("d.source", "d.key", "e.rest").agg(F.sum("d.size").alias("words"), F.count(F.lit(1)).alias("rows"))
    cuts = reached(keys, "key").select("source", "key", F.floor(F.col("rest") / F.col("rows")).alias("cut_words"))
    return materialize(targets.alias("t").join(cuts.alias("c"), same("t", "c"), "left").select(
        "t.source", "source_size", "target", "epochs", F.col("key").alias("cut"), F.coalesce("cut_words", F.lit(0)).alias("cut_words")
    ))


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows``, which have a column ``source``, beside the struct ``c`` of their source's cut."""
    held = cuts.select(F.col("source").alias("cut_source"), F.struct(cuts.columns).alias("c"))
    if cuts.count() <= HELD_SOURCES:
        held = F.broadcast(held)
    return rows.join(held, F.col("source").eqNullSafe(F.col("cut_source"))).drop("cut_source")


def _once_more(size: Column) -> Column:
    """Words of a document of ``size`` words that are taken beyond whole epochs."""
    below = F.when(F.col("key") < F.col("c.cut"), size).when(F.col("key") == F.col("c.cut"), F.least(size, "c.cut_words"))
    return F.coalesce(below, F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, weights: list[float] = WEIGHTS, share: float = 1.5, most_epochs: int = 2) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row.

    ``taken`` words of the document go into the mix, repeats counted.  The words taken
    from a source add up to its target, rounded down; if equal rows stand where it is
    cut, they share what is left evenly.  Texts without words and null texts have size 0
    and give nothing.  Reruns give the same mix.
    """
    sized = materialize(documents.select("doc_id", "source", _key().alias("key"), word_count(F.col("text")).alias("size")))
    taken = F.col("c.epochs") * F.col("size") + _once_more(F.col("size"))
    return _with_cuts(sized, _cuts(sized, weights, share, most_epochs)).select(
        "doc_id", "source", "size", "c.source_size", "c.target", taken.alias("taken")
    )


def mixed_documents(
    documents: DataFrame, weights: list[float] = WEIGHTS, share: float = 1.5, most_epochs: int = 2
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    The document at which a source reaches its budget is cut after its last taken word,
    and ``n_chars`` follows.  Documents without words are left out.
    """
    sized = materialize(documents.select("source", _key().alias("key"), word_count(F.col("text")).alias("size")))
    # The table's columns go by number, so that their names can't clash with others.
    numbers = {name: f"column_{k}" for k, name in enumerate(documents.columns)}
    rows = documents.select(*[F.col(name).alias(number) for name, number in numbers.items()], "source", "text", _key().alias("key"))
    rows = _with_cuts(rows.where(F.col("text").rlike(WORD)), _cuts(sized, weights, share, most_epochs))
    # Only the documents at a cut have their words counted.
    part = F.when(F.col("key") == F.col("c.cut"), _once_more(word_count(F.col("text"))))
    whole = F.when(F.col("key") < F.col("c.cut"), 1).otherwise(0) + F.col("c.epochs")
    copies = F.concat(F.array_repeat(F.lit(None).cast("long"), whole.cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array()))
    taken = rows.select(*numbers.values(), "text", F.explode(copies).alias("words"))
    # Split where words start, which keeps the white space between them.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("long")
    cut = F.array_join(F.slice(pieces, F.lit(1), (F.col("words") + lead).cast("int")), "")
    text = F.when(F.col("words").isNull(), F.col("text")).otherwise(cut)
    changed = {"text": text}
    if "n_chars" in numbers:
        changed["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    return taken.select(*[changed.get(name, F.col(number)).alias(name) for name, number in numbers.items()])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
