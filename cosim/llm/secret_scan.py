"""Find credentials in text: a wide pattern proposes, a random forest disposes.

Every long run of letters and digits that holds a digit is a candidate, and every
value of 8 or more characters that is assigned to a word such as "password".  Most
are checksums, ids, numbers, names or plain words.  The forest learns to tell them from secrets by
their length, changes of character class, coverage by dictionary words, the path
of the text and the words before the candidate.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosim.llm.spans import matches, replace_spans, text_hash
from cosim.sources.tables import read_table

LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
CONTEXT = 24

# Words that credentials don't hold but names, paths and placeholders do.
DICTIONARY = (
    "example sample test demo dummy default change replace insert your here user admin name key token secret "
    "password value config build version release module package library python java script image file data "
    "main branch master index page server client local host service node cluster table report order item part"
).split()
SECRET_WORDS = "password|passwd|pwd|secret|token|api.?key|access.?key|auth|bearer|credential"
# The sign of assignment is looked for first, as few places have one.
ASSIGNED = (
    rf"(?<=[:=][\s\"']{{0,2}})(?<=(?i:{SECRET_WORDS})[\"']?\s?[:=][\s\"']{{0,2}})"
    r"(?![\s\"'])[^\s\"'`<>,;()\[\]{}]{8,}(?<![.:?])"
)
CANDIDATE = f"(?:{ASSIGNED}|{LONG_RUN})"
DIGEST_WORDS = "commit|sha\\d*|md5|checksum|digest|hash|uuid|guid|revision|etag|id"
KNOWN_PREFIXES = r"^(AKIA|ASIA|ghp_|gho_|xox[bpas]-|sk_live_|rk_live_|glpat-)"
DUMMY_PATHS = "test|example|sample|fixture|mock|lock|vendor"
PATHS = ("", "src/settings.py", "deploy/prod.env", "config/app.yaml", "tests/fixtures/app.yaml", "docs/example.md", "vendor/packages.lock")


def features(value: Column, before: Column, path: Column) -> dict[str, Column]:
    """What the forest sees of a candidate; never null."""
    length = F.length(value)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "1")
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))
    near = F.lower(F.coalesce(before, F.lit("")))
    flag = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return {
        "length": length.cast("double"),
        "transitions": F.length(classes) / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "capitals": F.regexp_count(value, F.lit("[A-Z]")) / length,
        "signs": F.regexp_count(value, F.lit("[^A-Za-z0-9]")) / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(36)),
        "covered": 1 - uncovered / length,
        "hexadecimal": flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "known_prefix": flag(value.rlike(KNOWN_PREFIXES)),
        "secret_word": flag(near.rlike(rf"({SECRET_WORDS})[\s\"':=>]*$")),
        "digest_word": flag(near.rlike(rf"\b({DIGEST_WORDS})[\s\"':=>]*$")),
        "assigned": flag(near.rlike(r"[:=][\s\"']*$")),
        "dummy_path": flag(F.lower(path).rlike(DUMMY_PATHS)),
    }


def template_findings(spark: SparkSession, rows_per_form: int = 500) -> DataFrame:
    """Labelled findings ``(value, before, path, secret)`` made from common forms.

    For corpora without reviewed findings: random values in the usual forms of
    credentials, and the usual false alarms.  One in eight credentials and half of the
    false alarms lie in paths of tests, examples or foreign packages.
    """
    n = F.col("id")
    digest = F.sha2(n.cast("string"), 512)
    mixed = F.translate(F.base64(F.unhex(digest)), "=\r\n", "")
    capitals = F.upper(F.translate(mixed, "+/", "XY"))
    number = F.translate(digest, "abcdef", "123456")
    letters = F.translate(digest, "0123456789", "ghiklmnors")
    words = F.array(*[F.lit(w) for w in DICTIONARY])
    word = lambda k: F.element_at(words, (F.pmod(F.xxhash64(n, F.lit(k)), F.lit(len(DICTIONARY))) + 1).cast("int"))
    secret = F.element_at(
        F.array(*[F.lit(w) for w in ("password=", "token = \"", "secret: ", "api_key=\"", "auth_token: '", "pwd=")]),
        (F.pmod(F.xxhash64(n), F.lit(6)) + 1).cast("int"),
    )
    some = lambda least, most: (F.pmod(F.xxhash64(n, F.lit("size")), F.lit(most - least + 1)) + least).cast("int")
    cut = lambda text, least, most: F.substring(text, F.lit(1), some(least, most))
    plain = F.concat(word(1), F.lit(" "), word(2), F.lit(" "))
    forms = [
        (cut(digest, 16, 64), secret, 1),
        (cut(digest, 16, 40), secret, 1),
        (cut(mixed, 20, 64), secret, 1),
        (F.concat(F.lit("AKIA"), cut(capitals, 16, 16)), plain, 1),
        (F.concat(F.lit("ghp_"), cut(F.translate(mixed, "+/", "ab"), 36, 36)), plain, 1),
        (F.concat(F.lit("AKIA"), cut(capitals, 16, 16)), secret, 1),
        (cut(digest, 32, 64), F.element_at(F.array(*[F.lit(w) for w in ("commit ", "sha256: ", "md5=", "etag: \"")]), (n % 4 + 1).cast("int")), 0),
        (F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4), F.substring(digest, 17, 12)), F.lit("id: "), 0),
        (cut(number, 16, 24), plain, 0),
        (F.concat_ws("-", word(3), word(4), word(5), cut(number, 1, 3)), plain, 0),
        (F.concat_ws("_", F.lit("your"), word(3), word(4), F.lit("here"), cut(number, 1, 2)), secret, 0),
        (F.concat_ws("/", word(3), word(4), F.concat(word(5), cut(number, 1, 2)), word(6)), plain, 0),
        (cut(mixed, 8, 15), secret, 1),
        (F.concat(F.initcap(cut(letters, 4, 8)), cut(number, 2, 4), F.element_at(F.array(*[F.lit(c) for c in ("!", "#", "", "$")]), (n % 4 + 1).cast("int"))), secret, 1),
        (F.concat(cut(letters, 5, 9), cut(number, 1, 3), word(3), F.lit("!")), secret, 1),
        (cut(letters, 8, 14), secret, 0),
        (F.initcap(cut(letters, 8, 14)), secret, 0),
        (F.concat_ws("_", word(3), word(4)), secret, 0),
    ]
    made = F.array(*[
        F.struct(value.alias("value"), before.alias("before"), F.lit(label).alias("secret")) for value, before, label in forms
    ])
    dummy = F.pmod(F.xxhash64("value", F.lit("dummy")), F.lit(8)) < F.when(F.col("secret") == 1, 1).otherwise(4)
    path = lambda first, many: F.element_at(
        F.array(*[F.lit(p) for p in PATHS]), (F.pmod(F.xxhash64("value", F.lit("path")), F.lit(many)) + first).cast("int")
    )
    return spark.range(rows_per_form).select(F.inline(made)).where("length(value) >= 8").withColumn(
        "path", F.when(dummy, path(5, 3)).otherwise(path(1, 4))
    )


def _assembled(candidates: DataFrame) -> DataFrame:
    measured = features(F.col("value"), F.col("before"), F.col("path"))
    rows = candidates.withColumns({f"_{k}": v for k, v in measured.items()})
    return VectorAssembler(inputCols=[f"_{k}" for k in measured], outputCol="_features").transform(rows)


def fit_secret_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """Train on labelled findings ``(value, before, path, secret)``; ``secret`` is 0 or 1."""
    rows = _assembled(findings.where("value is not null and secret in (0, 1)"))
    forest = RandomForestClassifier(
        labelCol="secret", featuresCol="_features", numTrees=40, maxDepth=8, subsamplingRate=0.7, seed=11
    )
    return forest.fit(rows.select("_features", F.col("secret").cast("double").alias("secret")))


def find_secrets(
    documents: DataFrame, model: RandomForestClassificationModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """``(doc_id, text_hash, start, end, value, score)`` for every secret in every whole text.

    ``path`` names the column with the path of the text, if there is one.  Null
    and empty texts hold nothing; a repeated row reports its secrets again.
    """
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    found = documents.select("doc_id", text_hash().alias("text_hash"), where.alias("path"), F.explode(matches(F.col("text"), CANDIDATE, CONTEXT, "[0-9:=]")).alias("m"))
    scored = model.transform(_assembled(found.select("doc_id", "text_hash", "path", "m.*")))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold).select("doc_id", "text_hash", "start", "end", "value", "score")


def redact_secrets(documents: DataFrame, findings: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """``documents`` with every secret replaced by ``<secret>``; no document is dropped.

    Rows with a null or repeated ``doc_id`` are each redacted by their own text.
    """
    model = fit_secret_forest(findings if findings is not None else template_findings(documents.sparkSession))
    # Most texts hold no candidate and stay where they are.
    suspicious = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    some = documents.where(suspicious)
    return documents.where(~suspicious).unionByName(replace_spans(some, find_secrets(some, model, path), "<secret>"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential in the documents with its place; the value itself only as a digest."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    found = find_secrets(documents, fit_secret_forest(template_findings(spark)), "source")
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score")
