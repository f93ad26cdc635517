"""License findings against the same rules run by Python's own regular expressions."""

from __future__ import annotations

import random
import re

from attrition.llm import licenses
from attrition.llm.queries import document_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RULES = licenses.signature_rules()


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text):
    words = split(text)
    line, found = f" {' '.join(words)} ", []
    for priority, rule in enumerate(RULES):
        for hit in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", line):
            start = line[: hit.start()].count(" ") - 1
            found.append((start, start + hit.group().count(" ") + 1, priority, rule.name))
    within = lambda x, y: y[0] <= x[0] and x[1] <= y[1] and (x[:2] != y[:2] or y[2] < x[2])
    return len(words), [(a, b, name, not any(within((a, b, p), y) for y in found)) for a, b, p, name in sorted(found, key=lambda x: (x[0], -x[1], x[2]))]


def test_findings_match_brute_force(spark):
    rng = random.Random(1)
    # Made-up notices, whole and in pieces.
    parts = ["Licensed under the MIT License.", "SPDX-License-Identifier: GPL-3.0-or-later", "GNU Lesser General Public License, version 2.1", "CC BY-NC-SA 4.0", "mit license mit license", "é word"]
    parts += ["Neither the name of the Foo Bar nor the names of its contributors may be used to endorse or promote", "http://www.apache.org/licenses/LICENSE-2.0", "GNU General", "Public License", "all rights reserved"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(60)] + [None, "", "...", "mit", "x" * 10_000 + " Apache License", "MIT License " * 3000]
    docs = spark.createDataFrame([(i % 50 or None, t, "x", 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, rule string, row int, start int")
    found = licenses.find_licenses(docs).collect()
    got = [(r.doc_id, r.n_words, [(x.start, x.end, x.rule, x.kept) for x in r.findings]) for r in found]
    assert sorted(got, key=str) == sorted(((i % 50 or None, *brute_force(t)) for i, t in enumerate(texts)), key=str)


def test_every_keyword_is_in_every_match():
    assert len(RULES) > 200 and len({r.name for r in RULES}) > 200
    for rule in RULES:
        assert any(stem in rule.keyword for stem in licenses.STEMS), rule
        assert len(rule.keyword) > 2 and not set(rule.keyword) & set("()[]{}?|+*\\"), rule
        # Drop every optional piece and take the last choice of the others: the shortest matches still hold the keyword.
        short = re.sub(r"\(\?:[^()]*\)\?|.\?(?!:)", "", rule.pattern)
        short = re.sub(r"\(\?:\[\^ \]\+ \)\{\d,\d+\}", "", short)
        short = re.sub(r"\(\?:(?:[^()|]*\|)*([^()|]*)\)", r"\1", re.sub(r"\[(.)[^\]]*\]", r"\1", short))
        assert rule.keyword in short, (rule, short)


def test_digest_of_documents(spark, scratch_dir):
    # Made-up license lines.
    rows = [(1, "Released under the MIT License. See the Apache License."), (2, "CC BY-NC 4.0, mit license"), (3, None), (4, "GPL")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in document_licenses(spark, scratch_dir).collect()}
    assert found == {
        1: (9, 2, 3, 7, "apache,mit", "apache,mit", 0.9),
        2: (7, 2, 0, 5, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.6),
        3: (0, 0, None, None, "", "", 0.0),
        4: (1, 0, None, None, "", "", 0.0),
    }
