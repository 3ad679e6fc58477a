"""Find personal data in text, starting from known forms and learning contexts.

E-mail and IP addresses, card and phone numbers of the usual forms are the seeds.
The words before them are patterns.  Patterns and the tokens that they introduce
form a graph, on which confidence spreads in rounds: a pattern is as sure as the
tokens it introduces, a token as sure as its best pattern.  Tokens of other forms
behind sure patterns are reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.llm.spans import matches
from cosim.session import fresh_dir
from cosim.sources.tables import read_table

LOCAL = "[A-Za-z0-9._%+-]"
DOMAIN = "[A-Za-z0-9-]"

# Each form takes the longest text from the leftmost start.  They are written so
# that runs of any length need neither deep recursion nor repeated scans.
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@(?={DOMAIN}++\.{DOMAIN})(?:[A-Za-z0-9.-](?<!\.\.))+(?<!\.)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-]{2}))+(?<=[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
# Other tokens that could identify somebody: a run of six or more characters with a digit.
TOKEN = r"(?<![^\x20\x09-\x0D])(?=[^0-9\x20\x09-\x0D]*+[0-9])[^\x20\x09-\x0D]{6,}+"
CONTEXT = 40


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def known_forms(text: Column) -> Column:
    """Array of ``(start, order, end, kind, value, before)``, by start, then kind as listed in ``FORMS``."""
    return F.array_sort(F.concat(*[_of_form(text, kind, order) for order, kind in enumerate(FORMS)]))


def _of_form(text: Column, kind: str, order: int) -> Column:
    valid = F.filter(matches(text, FORMS[kind], CONTEXT, NEEDS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(
        valid,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
            F.lit(kind).alias("kind"), m["value"].alias("value"), m["before"].alias("before"),
        ),
    )


def _pattern(before: Column) -> Column:
    """The last two words before a token, or the only one; null if there is none.

    Words that hold a digit or @ are other data of a list or form and become ``#``.
    """
    words = F.regexp_extract(F.lower(before), r"(?:[^\s]+\s+)?[^\s]+\s*$", 0)
    plain = F.regexp_replace(F.regexp_replace(F.trim(words), r"\s+", " "), r"[^\s]*[0-9@][^\s]*", "#")
    return F.when(plain.rlike("[^\\s#]"), plain)


def discover(instances: DataFrame, rounds: int = 3, least_uses: int = 5, confidence: float = 0.8) -> DataFrame:
    """``(value, kind)`` of tokens that sure patterns introduce.

    ``instances`` has ``value``, ``pattern`` and ``kind``, null for tokens of unknown
    kind.  Patterns with fewer than ``least_uses`` different tokens don't count.
    """
    edges = instances.where("pattern is not null").groupBy("pattern", "value").agg(F.max("kind").alias("seed"))
    uses = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") >= least_uses)
    edges = edges.join(uses, "pattern").checkpoint()
    sure = edges.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    for _ in range(rounds):
        patterns = edges.join(sure, "value").groupBy("pattern", "kind").agg(
            (F.sum("score") / F.first("uses")).alias("score")
        )
        reached = edges.where("seed is null").select("pattern", "value").join(patterns, "pattern")
        best = reached.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("b")).select("value", "b.kind", "b.score")
        seeds = edges.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
        sure = seeds.distinct().unionByName(best).checkpoint()
    known = edges.where("seed is not null").select("value")
    return sure.where(F.col("score") >= confidence).join(known, "value", "left_anti").select("value", "kind")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, known, spans)`` for every row: the spans of known forms, and all spans.

    Both are arrays of ``(start, order, end, kind)``.  Null and empty texts have
    none.  Equal rows give equal results; ``doc_id`` should otherwise be unique.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    documents.select("doc_id", known_forms(text).alias("known"), matches(text, TOKEN, CONTEXT).alias("tokens")).write.parquet(folder)
    scanned = spark.read.parquet(folder)
    apart = lambda m, k: (m["end"] <= k["start"]) | (k["end"] <= m["start"])
    others = scanned.where("size(tokens) > 0").select(
        "doc_id", F.explode(F.filter("tokens", lambda m: F.forall("known", lambda k: apart(m, k)))).alias("m")
    ).select("doc_id", "m.start", "m.end", "m.value", _pattern(F.col("m.before")).alias("pattern"))
    seeds = scanned.select(F.explode("known").alias("m")).select(
        "m.value", _pattern(F.col("m.before")).alias("pattern"), "m.kind"
    )
    found = discover(seeds.unionByName(others.select("value", "pattern", F.lit(None).cast("string").alias("kind"))))
    order = F.array_position(F.array(*[F.lit(k) for k in FORMS]), F.col("kind")).cast("int") - 1
    added = others.join(found, "value").groupBy("doc_id").agg(
        F.collect_set(F.struct("start", order.alias("order"), "end", "kind")).alias("added")
    )
    known = F.transform("known", lambda m: F.struct(m["start"].alias("start"), m["order"].alias("order"), m["end"].alias("end"), m["kind"].alias("kind")))
    return scanned.withColumn("known", known).join(added, "doc_id", "left").select(
        "doc_id", "known", F.when(F.col("added").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "added"))).alias("spans")
    )


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and places, without the data themselves."""
    found = find_personal_data(read_table(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in FORMS], F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
