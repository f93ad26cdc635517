"""Every job over the text tables with the parameters it runs with, against plain versions of its rules."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from brute_force import components

from attrition.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LANGUAGES = {"en": "the of and with from this that", "fr": "le la des avec pour dans cette", "de": "der die und mit nicht eine auf"}


def lower(text: str | None) -> str:
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text or "")


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def made_up_documents() -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Documents, benchmark items and labels.  All texts, insults and credentials are made up for the test."""
    rng = random.Random(3)
    some = lambda n, lang: [rng.choice(LANGUAGES[lang].split()) if rng.random() < 0.4 else f"{lang}{rng.randrange(3000)}" for _ in range(n)]
    passages = [some(35, "en") for _ in range(3)]
    items = [(f"b{i}", " ".join(some(n, "en"))) for i, n in enumerate((25, 10, 12, 4))] + [("b4", None), ("b5", "-- !"), ("b6", "The OF, and")]
    secrets = ["PassWord = 'hunter2222'", "api_key:short secret=token=abcdefg", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "token=" + "a1" * 14]
    docs, labels = [], []
    for i in range(150):
        lang = rng.choice(sorted(LANGUAGES))
        words = some(rng.choice((5, 40, 120)), lang)
        toxic = i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), ". you filthy grobblewort .")
        if i % 4 == 1:
            words += rng.choice(passages) + some(5, lang)
        if i % 9 == 2:
            words.insert(3, rng.choice(items)[1] or "the of")
        if i % 5 == 3:
            words.insert(1, rng.choice(secrets))
        text = rng.choice((" ", "\n", "  ")).join(words)
        if i % 10 == 7:  # a near copy of an earlier text, or an exact one
            text = docs[i - 5][1] + rng.choice(("", " end"))
        docs.append((i * 7, text, lang if i % 11 else None, rng.choice(("web", "web", "books", "code", None))))
        if "grobblewort" in text or i % 2:
            labels.append((i * 7, int("grobblewort" in text)))
    odd = [None, "", " \t\n", "½ 12 !!", "é  ü É", "x " * 2000, docs[0][1]]
    return docs + [(2000 + i, text, None, None) for i, text in enumerate(odd)], items, labels


@pytest.fixture(scope="module")
def tables():
    return made_up_documents()


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    """Runs a job over the stored tables and returns its rows by document."""
    folder = str(tmp_path_factory.mktemp("tables"))
    schemas = ("doc_id long, text string, lang string, source string", "item_id string, text string", "doc_id long, toxic int")
    for name, rows, schema in zip(("documents", "benchmark", "labels"), tables, schemas, strict=True):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    def rows_of(job):
        found = job(spark, folder).collect()
        rows = {r.doc_id: r for r in found}
        assert len(found) == len(rows) == len(tables[0])
        return rows

    rows_of.folder = folder
    return rows_of


@pytest.mark.parametrize(("job", "unit", "window", "size"), [(queries.repeated_word_passages, b" ", 20, "n_words"), (queries.repeated_byte_passages, b"", 100, "n_bytes")], ids=["words", "bytes"])
def test_repeated_passages(run, tables, job, unit, window, size):
    seen, want = set(), {}
    for doc_id, text, *_ in tables[0]:
        units = [x.encode() for x in WORD.findall(text or "")] if unit else [bytes([x]) for x in (text or "").encode()]
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            content = tuple(units[at : at + window])
            if content in seen:
                gone[at : at + window] = [True] * window
            seen.add(content)
        want[doc_id] = (len(units), sum(gone), digest(unit.join(x for x, g in zip(units, gone, strict=True) if not g)))
    assert sum(x[1] for x in want.values()) > 500
    assert {i: (r[size], r.n_removed, r.kept_sha256) for i, r in run(job).items()} == want


def test_similar_documents(run, tables):
    ids = [x[0] for x in tables[0]]
    want = {ids[i]: (n, ids[low]) for i, (n, low) in components([x[1] for x in tables[0]], 4, 85).items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in run(queries.similar_documents).items()} == want


def test_secrets(run, tables):
    kinds = {
        "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    found = run(queries.document_secrets)
    for doc_id, text, *_ in tables[0]:
        spans = [(x.start(), list(kinds).index(kind), kind, x.end()) for kind, (find, group, least) in kinds.items() for x in find.finditer(text or "") if len(x[group]) >= least]
        row = found[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[2] == kind for s in spans) for kind in kinds)
        assert row.base_sha256 == digest(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))


def test_contamination(run, tables):
    windows: dict[tuple, set] = {}
    for item, text in tables[1]:
        words = LETTERS_AND_DIGITS.findall(lower(text))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    found, hits = run(queries.contaminated_documents), 0
    for doc_id, text, *_ in tables[0]:
        words, hit, items = LETTERS_AND_DIGITS.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    items |= own
        hits += bool(hit)
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert row.items_sha256 == digest(",".join(sorted(items)))
    assert hits > 10


def test_search(spark, run, tables):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = {doc_id: Counter(lower(x) for x in split.findall(text or "")) for doc_id, text, *_ in tables[0]}
    bags = {i: bag for i, bag in bags.items() if bag}
    docs, length, holding = len(bags), sum(x.total() for x in bags.values()), Counter(term for bag in bags.values() for term in bag)
    want = []
    for item, text in tables[1]:
        scores = []
        for doc_id, bag in bags.items():
            m = 75 + 25 * bag.total() * docs // length
            terms = [lower(x) for x in split.findall(text or "")]
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms if bag[t])
            if score > 0:
                scores.append((-score, doc_id))
        want += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    found = queries.benchmark_search(spark, run.folder).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == want


def test_shards(run, tables):
    found = run(queries.sharded_documents)
    for doc_id, text, *_ in tables[0]:
        content = (text or "").encode()
        assert (found[doc_id].size, found[doc_id].text_crc32) == (len(content) + 16, zlib.crc32(content))
    counts = Counter(r.shard for r in found.values())
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in found.values()} == {(k, i) for k, n in counts.items() for i in range(n)}


def test_mix(run, tables):
    found = run(queries.mixed_documents)
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text, *_ in tables[0]}
    by_source = Counter()
    for doc_id, _, _, source in tables[0]:
        by_source[source] += sizes[doc_id]
    order = [*sorted(x for x in by_source if x is not None), None]
    weights, total, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(by_source.values()), set()
    while True:  # sources above twice their size stop there, and the others share the rest
        rest = total - sum(2 * by_source[s] for s in full)
        share = {s: rest * weights[s] / sum(weights[x] for x in order if x not in full) for s in order if s not in full}
        above = {s for s, x in share.items() if x > 2 * by_source[s]}
        if not above:
            break
        full |= above
    target = share | {s: 2 * by_source[s] for s in full}
    taken = Counter()
    for doc_id, _, _, source in tables[0]:
        row = found[doc_id]
        assert (row["size"], row.source_size) == (sizes[doc_id], by_source[source]) and row.target == pytest.approx(target[source])
        assert row.taken <= 2 * row["size"] and (row["size"] == 0 or len(row.shards) == row.taken // row["size"])
        taken[source] += row.taken
    assert all(abs(taken[s] - target[s]) <= max(sizes[x[0]] for x in tables[0] if x[3] == s) for s in order)


def test_languages(run, tables):
    found = run(queries.document_languages)
    for doc_id, text, lang, _ in tables[0]:
        row = found[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(x.isalpha() for x in text or ""))
    right = [found[i].lang_pred == lang for i, _, lang, _ in tables[0] if lang and found[i].held_out]
    assert sum(right) >= 0.9 * len(right)


def test_toxicity(run, tables):
    found = run(queries.document_toxicity)
    for doc_id, text, *_ in tables[0]:
        row = found[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5) == ("grobblewort" in (text or ""))
        assert all("grobblewort" in text[x.start : x.end] for x in row.offending) and bool(row.offending) == bool(row.predicted)


def test_embeddings(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (np.repeat(rng.standard_normal((60, 32)), 5, axis=0) + 0.2 * rng.standard_normal((300, 32))).astype(np.float32)
    labels = [i % 2 if i % 17 else None for i in range(300)]
    spark.createDataFrame([(i, v.tolist(), x) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    for i, x in enumerate(labels):
        linked[i] &= [x is not None and x == y and i != j for j, y in enumerate(labels)]
    found = {r.vec_id: r for r in queries.near_duplicate_embeddings(spark, str(tmp_path)).collect()}
    links = np.array([found[i].n_links for i in range(300)])
    assert linked.sum() > 100 and (links <= linked.sum(axis=1)).all() and links.sum() >= 0.97 * linked.sum()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
