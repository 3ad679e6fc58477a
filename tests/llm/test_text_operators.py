"""Operators on text against brute force, exact round trips and odd rows."""

import os
import re
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cosim.llm.fingerprints import simhash, within_radius
from cosim.llm.mixing import mix_sources, mixed_documents, word_count
from cosim.llm.ngram_join import ngram_components
from cosim.llm.packing import pack_pieces, plan_sequences, token_ids
from cosim.llm.personal_data import find_personal_data
from cosim.llm.quality import fit_quality, score_quality, text_statistics
from cosim.llm.secret_scan import redact_secrets
from cosim.llm.spans import matches
from cosim.llm.toxicity import fit_toxicity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def words(first, n):
    return " ".join(f"w{first + k}" for k in range(n))


ODD = [None, "", "  \n ", "one", "One", words(0, 3), words(0, 40), words(0, 40), words(0, 39) + " x", words(500, 30_000)]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    texts = ODD + [words(k % 3, n) for k in range(3) for n in range(4, 30)] + [words(100, 60 + k) for k in range(30)]
    sets = []
    for text in texts:
        w = re.findall(r"\S+", (text or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(spark, texts), width, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_mix_meets_targets_to_the_word(spark):
    texts = [None, ""] + [words(0, n) for n in range(1, 40)]
    docs = documents(spark, texts, [None, "z"] + ["a", "b", None] * 13)
    rows = mix_sources(docs).collect()
    for source in ("a", "b", "z", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target + 1e-6)
    assert all(r.taken <= 2 * r.size for r in rows)
    assert mixed_documents(docs).agg(F.sum(word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)


def test_mix_holds_rows_without_id_and_equal_rows(spark):
    docs = documents(spark, [words(0, 9), words(20, 9), words(40, 9)])
    docs = docs.unionByName(docs.where("doc_id = 0")).withColumn("doc_id", F.when(F.col("doc_id") < 2, F.col("doc_id")))
    mixed = mixed_documents(docs, share=2.0)
    assert sorted(r.text for r in mixed.collect()) == sorted(2 * [r.text for r in docs.collect()])


def test_mix_takes_columns_of_any_name(spark):
    docs = documents(spark, ODD).withColumns({name: F.lit(7) for name in ("size", "taken", "key", "c", "cut", "words", "column_0")})
    mixed = mixed_documents(docs, share=1.0)
    assert mixed.columns == docs.columns and {r["size"] for r in mixed.collect()} == {7}
    assert sorted(r.text for r in mixed.collect()) == sorted(t for t in ODD if t and t.strip())


def test_secrets_are_replaced_in_their_own_text_only(spark):
    # Made-up credentials for the test.
    secret = "password=" + "9f3a7c1b5e8d2046" * 2
    texts = [f"start {secret} end", "An ordinary sentence that holds no credential at all", f"{secret}", None, "x"]
    docs = documents(spark, texts + texts)
    for doc_id in (F.lit(None).cast("long"), F.lit(3).cast("long"), F.col("doc_id")):
        got = [r.text for r in redact_secrets(docs.withColumn("doc_id", doc_id)).collect()]
        assert sorted(got, key=str) == sorted(2 * ["start password=<secret> end", texts[1], "password=<secret>", None, "x"], key=str)


def test_sequences_hold_every_piece_without_gaps(spark):
    lengths = [1, 1, 2, 3, 5, 5, 6, 7, 8, 9, 10, 10, 4, 4, 4]
    pieces = spark.createDataFrame([(i // 2, i % 2, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    end = {}
    for r in sorted(pack_pieces(pieces, 10).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 10 and sum(end.values()) == sum(lengths)
    assert len(end) == -(-sum(lengths) // 10)
    assert plan_sequences({}, 10) == []


def test_secrets_are_replaced_and_other_text_stays(spark):
    # Made-up credentials and identifiers.
    texts = ['see password=3f9a0c77be12d4a6f0 here', "commit 9fceb02d0ae598e95dc970b74767f19372d61af8", None, "", "plain text"]
    got = {r.doc_id: r.text for r in redact_secrets(documents(spark, texts)).collect()}
    assert got == {0: "see password=<secret> here", 1: texts[1], 2: None, 3: "", 4: "plain text"}


def test_short_passwords_are_replaced_and_assigned_words_stay(spark):
    # Made-up credentials.
    hidden = {"password=Tr0ub4dor3 x": "password=<secret> x", "pwd=hunter2secret9!": "pwd=<secret>", "db_password: 'kT9#qLm2' y": "db_password: '<secret>' y"}
    kept = ["password: required", "the token: undefined value", "secret = everybody knows", "ratio=12345678 and time: 10:30:00"]
    got = {r.doc_id: r.text for r in redact_secrets(documents(spark, list(hidden) + kept)).collect()}
    assert [got[i] for i in range(len(got))] == list(hidden.values()) + kept


def test_matches_are_placed_in_texts_with_many(spark):
    text = "🙂 " + " ".join(f"no {k}" for k in range(1_000))
    rows = documents(spark, [text, "a1b22", None]).select("doc_id", F.inline(matches(F.col("text"), "[0-9]+", 9))).collect()
    expected = [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", text)]
    assert [(r.start, r.end, r.value) for r in rows if r.doc_id == 0] == expected
    assert [r.before for r in rows if r.doc_id == 1] == ["a", "1b"]


def test_identifiers_in_lists_are_learned(spark):
    # Made-up addresses and numbers.
    texts = [f"ref: B{k}7733 mail: user{k}@mail.example.com" for k in range(30)] + ["ref: B997733 mail: k-99812-zz"]
    spans = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}[30]
    assert [(s.kind, texts[30][s.start : s.end]) for s in spans] == [("email", "k-99812-zz")]


def test_personal_data_of_known_and_learned_forms(spark):
    # Made-up addresses and numbers; "k-…" has no known form but stands where addresses stand.
    texts = [f"filler customer contact: user{k}@mail.example.com" for k in range(30)] + ["x customer contact: k-99812-zz", None, "🙂 1.2.3.4"]
    got = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert [(s.kind, s.start) for s in got[0].known] == [("email", 25)]
    assert got[30].known == [] and [s.kind for s in got[30].spans] == ["email"]
    assert got[31].spans == [] and (got[32].known[0].start, got[32].known[0].end) == (2, 9)


def test_equal_texts_have_equal_fingerprints(spark):
    got = {r.doc_id: r.fingerprint for r in simhash(documents(spark, ODD)).collect()}
    assert len(got) == len(ODD) and got[6] == got[7] and got[0] == got[1] == got[2] == 0
    values = [0, 1, 7, 15, -1, -2, 1 << 62]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = {(r.query, r.fingerprint) for r in within_radius(table, table).collect()}
    differ = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert near == {(a, b) for a in values for b in values if differ(a, b) <= 3}


def test_classifiers_separate_held_out_texts(spark):
    # Made-up texts: "grumblefit" stands for an insult.
    kind = [(f"the good {words(k, 20)} day", 0) for k in range(60)]
    rude = [(f"the grumblefit {words(k, 20)} day", 1) for k in range(60)]
    model = fit_toxicity(kind[:40] + rude[:40])
    texts = [t for t, _ in kind[40:] + rude[40:]] + [None, ""]
    scores = [r.score for r in documents(spark, texts).withColumn("score", toxicity(spark, model)).orderBy("doc_id").collect()]
    assert max(scores[:20] + scores[40:]) < 0.7 <= min(scores[20:40])

    junk = [f"###$$$ {'!! '.join(['SPAM'] * (k + 5))}" for k in range(60)]
    measured = text_statistics(documents(spark, [t for t, _ in kind] + junk + [None]))
    learned = measured.where("doc_id % 3 > 0 and doc_id < 120").select("x", (F.col("doc_id") < 60).cast("double").alias("y"))
    score = {r.doc_id: r.score for r in score_quality(measured, fit_quality(learned)).collect()}
    assert min(score[i] for i in range(0, 60, 3)) > 0.5 > max(score[i] for i in range(60, 120, 3))
    assert 0 <= score[120] <= 1


def test_toxic_words_of_common_letter_runs_count():
    # Made-up texts: "planter" stands for an insult; all its letter runs are in ordinary words.
    ordinary = [(f"plant a lantern in the center {words(k, 20)}", 0) for k in range(60)]
    toxic = [(f"a planter in the center {words(k, 20)}", 1) for k in range(60)]
    score = fit_toxicity(ordinary[:40] + toxic[:40]).scorer()
    assert max(score(t) for t, _ in ordinary[40:]) < 0.7 <= min(score(t) for t, _ in toxic[40:])


def test_remembered_words_have_the_ids_of_the_whole_text():
    file = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    text = "It's  THE End, end. <|endoftext|> a<b !!'s ÀÉÎ Straße\nİstanbul ΣΑΣ e\u0301te\u0301 ½ ª x² 12,5 don't'll 日本 🙂\tz " * 2
    whole = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
    assert memoryview(token_ids(file)(text)).cast("I").tolist() == whole
