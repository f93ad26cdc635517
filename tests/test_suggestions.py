"""Shutdown risk on unseen companies, and proposed label rules."""

from __future__ import annotations

import math
import random
from attrition.operators.suggestions import suggest_rules
from attrition.sources.tables import LABEL_RULES_SCHEMA

CLEAN = "company string, total_laid_off int, funds_raised_millions int, stage string, percentage_laid_off string"


def loss(rows):
    known = [r for r in rows if r.full_layoff is not None]
    share = sum(r.full_layoff for r in known) / len(known)
    score = lambda p: -sum(math.log(p(r) if r.full_layoff else 1 - p(r)) for r in known) / len(known)
    return score(lambda r: r.probability), score(lambda r: share)


def test_variants_of_commoner_labels(spark):
    counts = {"Retail": 50, "retail": 3, "Real Estate": 20, "RealEstate": 2, "Logistics": 30, "Logistcs": 1, "Transportation": 40, "Transport": 4, "Transport Law": 1, "Media": 9, "Medics": 9, " ": 5, None: 7, "cryptic": 8}
    rows = spark.createDataFrame([(label, "x") for label, n in counts.items() for _ in range(n)], "industry string, country string")
    rules = spark.createDataFrame([(4, "industry", "crypt", "industry", "set", "Crypto")], LABEL_RULES_SCHEMA)
    found = suggest_rules(rows, rules, ["industry", "country"]).collect()
    assert [(r.rule_id, r.match_prefix, r.value, r.reason, r.rows, r.also_changes) for r in found] == [
        (5, "transport", "Transportation", "longer form", 4, ["Transport Law"]),
        (6, "retail", "Retail", "same letters", 3, []),
        (7, "realestate", "Real Estate", "same letters", 2, []),
        (8, "logistcs", "Logistics", "one letter apart", 1, []),
    ]
