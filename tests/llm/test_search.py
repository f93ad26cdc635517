"""Ranked search against brute force on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from attrition.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def brute_force(texts, items, top):
    bags = [(i, Counter(words(t))) for i, t in texts]
    n, total = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // total if total else 75
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words(text))
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, r + 1, None if none else doc, -s) for r, (s, none, doc) in enumerate(sorted(scored)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize(("item_terms", "pairs"), [(search.ITEM_TERMS, search.SCORED_PAIRS), (5, 50)])
def test_ranks_match_brute_force(spark, monkeypatch, item_terms, pairs):
    monkeypatch.setattr(search, "ITEM_TERMS", item_terms)
    monkeypatch.setattr(search, "SCORED_PAIRS", pairs)
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(("Ab", "ab,", "Éa", "c-d", "x1", "rare", "zz")) + rng.choice(("", "", str(rng.randrange(9)))) for _ in range(n))
    texts = [(i, some(rng.choice((0, 1, 3, 3, 40)))) for i in range(150)]
    texts += [(200 + i, "ab rare") for i in range(30)] + [(7, "ab rare"), (None, "ab rare"), (300, None), (301, "... "), (302, "zz " * 5000)]
    items = [(1, "ab AB zz1"), (2, "rare"), (3, "unknown"), (4, None), (5, ""), (None, "éa Éa c"), (6, some(30))]
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in texts], "doc_id long, text string, item int, m int, key string").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search.search_documents(docs, asked, top=6).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(texts, items, 6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search_documents(none, items).collect() == []
    assert search.search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
