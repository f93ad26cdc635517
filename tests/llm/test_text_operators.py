"""Text operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
import re
import zlib

import pytest
from brute_force import components, made_up_texts, without_repeats
from pyspark.sql import functions as F

from attrition.llm import contamination, language, mixing, repeats, secrets, sharding, shingles, suffixes, toxicity

SCHEMA = "doc_id long, text string, source string, id string, n int, key int, shard int"


def frame(spark, texts):
    """The texts as documents whose other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("hot_above", [repeats.HOT_ABOVE, 3])
@pytest.mark.parametrize(
    ("unit", "resolve"), [(repeats.WORDS, suffixes.earlier_by_fm_index), (repeats.BYTES, suffixes.earlier_by_previous_factor)], ids=["words", "bytes"]
)
def test_repeats_match_brute_force(spark, unit, resolve, hot_above):
    texts = made_up_texts(1, 60)
    found = repeats.remove_repeats(frame(spark, texts), unit, window=8, gram=3, resolve=resolve, hot_above=hot_above).collect()
    assert {r.doc_id: (r.n_units, r.n_removed, bytes(r.kept)) for r in found} == without_repeats(texts, unit, 8)


@pytest.mark.parametrize(
    ("unit", "resolve"), [(repeats.WORDS, suffixes.earlier_by_fm_index), (repeats.BYTES, suffixes.earlier_by_previous_factor)], ids=["words", "bytes"]
)
def test_common_passages_meet_across_batches(spark, monkeypatch, unit, resolve):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1)  # every key gets an index of its own
    monkeypatch.setattr(repeats, "HELD_BYTES", 100)
    rng = random.Random(7)
    other = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(9)))
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [f"{other()} {passage} {other()}".strip() for _ in range(40)]
    texts += [f"{other()} {run} {other()}".strip() for run in ("p3 p4 p5 p6", "p8 p9 p10 p11 p12") * 6]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = repeats.remove_repeats(frame(spark, texts), unit, window=8, gram=3, resolve=resolve, hot_above=9).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_units, r.n_removed, bytes(r.kept)) for r in found} == without_repeats(texts, unit, 8)


@pytest.mark.parametrize(("unit", "window", "gram", "resolve"), [(repeats.WORDS, 20, 5, suffixes.earlier_by_fm_index), (repeats.BYTES, 100, 24, suffixes.earlier_by_previous_factor)], ids=["words", "bytes"])
def test_texts_without_an_id_of_their_own_match_brute_force(spark, unit, window, gram, resolve):
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [some(30) for _ in range(5)]
    texts = [" ".join([*some(rng.randrange(60)), *rng.choice([[], *passages]), *some(rng.randrange(60))]) for _ in range(90)]
    rows = [(None if i % 3 == 0 else 4 if i % 3 == 1 else i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = F.when(F.col("doc_id").isNull(), F.shiftrightunsigned(F.xxhash64("text"), 2))
    placed = docs.withColumn("order", F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", order), F.hash("text"))).orderBy("order").collect()
    want = without_repeats([r.text for r in placed], unit, window)
    found = repeats.remove_repeats(docs, unit, window, gram, resolve).collect()
    assert sorted((str(r.doc_id), r.n_units, r.n_removed, bytes(r.kept)) for r in found) == sorted((str(r.doc_id), *want[i]) for i, r in enumerate(placed))


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(5, text), (5, text), (None, text), (3, None)], "doc_id long, text string")
    found = repeats.remove_repeats(rows, repeats.WORDS, 8, 3, suffixes.earlier_by_fm_index).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in found) == [(-1, 30), (3, 0), (5, 0), (5, 0)]


def test_similarity_join_matches_brute_force(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(400)}" for _ in range(60)]
    texts = made_up_texts(3, 20)
    for edits in (0, 1, 1, 1, 2, 2, 3, 3, 5, 8):  # near copies of one text
        copy = list(base)
        for at in rng.sample(range(60), edits):
            copy[at] = f"x{rng.randrange(6)}"
        texts.append(" ".join(copy))
    texts.append(texts[-10].upper())
    found = shingles.join_similar(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, 4, 85)


@pytest.mark.parametrize("broadcast", [contamination.BROADCAST_WINDOWS, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", broadcast)
    texts = made_up_texts(4, 40)
    items = [(1, "A b, aa B ba a"), (2, "ab"), (3, None), (4, "...")]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: find.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    want = {}
    for i, text in enumerate(texts):
        words, hits, names = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            for window in [own[j : j + 4] for j in range(max(1, len(own) - 3))] if own else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hits |= set(range(at, at + len(window)))
                        names.add(str(item))
        want[i] = (len(words), sorted(hits), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(frame(spark, texts), benchmark, size=4).collect()
    assert {r.doc_id: (r.n_words, r.hits, r["items"]) for r in found} == want


def test_texts_without_a_letter_have_no_language(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat sat", "en"), ("le chat noir", "fr"), ("\u00b2", None), ("\u00bd 12", None), ("\u2167 _", None), (None, None), ("le", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.fit_language_model(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "fr", "und", "und", "und", "und", "fr"]


def test_many_small_sources_do_not_gather(spark):
    docs = spark.createDataFrame([(i, "x", f"s{i}") for i in range(4000)], "doc_id long, text string, source string")
    starts = docs.select(sharding.unit_hash(F.concat(F.lit("="), "source"), seed=0).alias("x")).groupBy(F.floor(F.col("x") * 10)).count().collect()
    assert len(starts) == 10 and max(r["count"] for r in starts) < 600
    found = sharding.shard_by_source(docs, shards=4).groupBy("shard").count().collect()
    assert [r["count"] for r in found] == [1000] * 4


def test_shards_mirror_the_sources(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 10)
    docs = frame(spark, made_up_texts(5, 94))
    found = sharding.shard_by_source(docs.unionByName(docs.limit(5)), shards=7).collect()
    places = sorted((r.shard, r.slot) for r in found)
    sizes = [sum(s == k for s, _ in places) for k in range(7)]
    assert len(found) == 105 and sizes == [15] * 7
    assert places == [(k, i) for k in range(7) for i in range(15)]
    for source in ("s0", "s1", "s2", None):
        counts = [sum(r.shard == k and r.source == source for r in found) for k in range(7)]
        assert max(counts) - min(counts) <= 2


def test_mix_meets_its_targets(spark):
    assert mixing.target_sizes([100, 10, 50], [1, 1, 1], 240) == [120.0, 20.0, 100.0]
    docs = frame(spark, made_up_texts(6, 200)).withColumn("size", F.size(F.split(F.coalesce("text", F.lit("")), " ")))
    found = mixing.mix_sources(docs.filter("size < 100"), (5, 2, 1), shards=4).collect()
    again = mixing.mix_sources(docs.filter("size < 100"), (5, 2, 1), shards=4).collect()
    assert sorted((r.doc_id, r.places) for r in found) == sorted((r.doc_id, r.places) for r in again)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r["size"] * len(r.places) for r in own) - own[0].target) <= 60
        assert all(len(r.places) <= 2 and all(0 <= p.part < 4 for p in r.places) for r in own)


def checked_token(body: str) -> str:
    """A made-up token with a valid checksum."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[digit] + digits
    return f"ghp_{body}{digits}"


def test_secrets_are_located(spark):
    # All credentials here are made up for the test.
    good = checked_token("A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5")
    texts = ["É PassWord: 'hunter22' token=abc secret=token=abcdef", f"x {good} {good[:-1]}_", "AKIA" + "Z" * 16 + " AKIAZ", "f" * 24 + " " + "a" * 23, None, ""]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert found == {0: [("assign", 2, 21), ("assign", 33, 52)], 1: [("checked", 2, 42)], 2: [("access", 0, 20)], 3: [("hex", 0, 24)], 4: [], 5: []}


def test_language_of_unseen_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_language_model(docs.filter("doc_id % 3 != 1"))
    found = language.identify_language(docs.filter("doc_id % 3 = 1"), model).join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    odd = language.identify_language(frame(spark, [None, "", "12 34 !!"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_toxicity_of_unseen_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    model = toxicity.fit_toxicity_model(docs.filter("doc_id % 5 != 0"))
    found = toxicity.score_toxicity(docs.filter("doc_id % 5 = 0"), model).join(docs, "doc_id").select("score", "toxic", "offending").collect()
    caught = [r.score >= 0.5 for r in found if r.toxic]
    assert sum(caught) >= 0.75 * len(caught)
    assert sum(r.score >= 0.5 for r in found if not r.toxic) <= 0.01 * len(found)
    odd = toxicity.score_toxicity(frame(spark, [None, "", "..."]), model).collect()
    assert [r.score for r in odd] == [0.0] * 3


def test_empty_tables(spark):
    none = frame(spark, ["a"]).limit(0)
    assert repeats.remove_repeats(none, repeats.WORDS, 8, 3, suffixes.earlier_by_fm_index).count() == 0
    assert shingles.join_similar(none).count() == 0
    assert contamination.find_contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert sharding.shard_by_source(none, 4).count() == 0
    assert mixing.mix_sources(none, (1,), size_col="n").count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert language.identify_language(none, language.fit_language_model(none.withColumn("lang", F.lit("en")))).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity_model(none.withColumn("toxic", F.lit(1)))).count() == 0
