"""Company name clusters equal a brute-force union-find over the same linking rule."""

from __future__ import annotations

import regex

from attrition.functions.text import fold_text
from attrition.operators.resolution import LEGAL_FORMS, FUZZY_LENGTH, resolve_names
from layoff_rows import layoffs_frame

# Made-up company spellings: case, accents, punctuation, spacing, legal forms, typos and look-alikes.
NAMES = [
    "Acme, Inc.", "ACME Inc", "Acmé", " acme", "Acme\tLtd", "Acne",
    "Qorvanta Group", "Qorvamta Group", "QORVANTA  GROUP LLC", "Qorvanta Grp",
    "Norvik Robotics", "Norvik-Robotics", "Norvik Robotic", "Norvik Robotics GmbH",
    "Solo", "Sola", "Bally's", "Ballys", "Oy Hammas Oy", "Oy Hammas",
    "!!!", " ", "", "Chain00000", "Chain00001", "Chain00011", "Chain00111", "Chain01111", "Chain11111",
]


def core(name: str) -> str:
    text = regex.sub(r"[^\p{L}\p{N}]+", " ", fold_text(name)).strip()
    return regex.sub(r"( (" + "|".join(LEGAL_FORMS) + r"))+$", "", text).strip() or fold_text(name)


def keys(c: str) -> set[str]:
    if len(c) < FUZZY_LENGTH:
        return {"c:" + c}
    return {"c:" + c, "d:" + c} | {"d:" + c[:i] + c[i + 1:] for i in range(len(c))}


def brute_force_clusters(names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in names:
        for b in names:
            if keys(core(a)) & keys(core(b)):
                parent[find(a)] = find(b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), set()).add(n)
    return {frozenset(g) for g in groups.values()}


def test_clusters_match_brute_force(spark):
    rows = [(n, None, None, None, None, None, None, None, None) for n in NAMES] + [(None,) + (None,) * 8]
    got = resolve_names(layoffs_frame(spark, rows)).collect()
    clusters = {}
    for r in got:
        clusters.setdefault(r.cluster, set()).add(r.spelling)
    assert {frozenset(g) for g in clusters.values()} == brute_force_clusters(NAMES)
    by_name = {r.spelling: r for r in got}
    assert by_name["Acme, Inc."].cluster == by_name["Acmé"].cluster
    assert by_name["Acne"].cluster != by_name["Acmé"].cluster
    assert by_name["Qorvamta Group"].cluster == by_name["QORVANTA  GROUP LLC"].cluster
