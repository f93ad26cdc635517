"""Rows that are packed for a shuffle, or compared without moving them, come back as they were."""

from __future__ import annotations

import datetime as dt

from attrition.functions.packing import repartition_packed
from attrition.operators.numbering import deduplicate, deduplicate_few
from layoff_rows import bag, layoffs_frame, tuples

# Made-up rows with text that is easily changed when it is packed.
ODD = [
    (None, "", " ", 0, "null", " ", 'a "b" \\ c', "[1,2]", -5),
    ("", None, "\x01\n\t", None, "0.10", "É\U0001f600", "a,b", None, 2147483647),
    (None,) * 9,
]


def test_packed_rows_keep_every_value(spark):
    rows = layoffs_frame(spark, ODD * 2).selectExpr("*", "date'2023-01-05' AS day", "3000000000L AS big", "0.1D AS share")
    packed = repartition_packed(rows, "company", "day")
    assert packed.schema.simpleString() == rows.schema.simpleString()
    assert bag(tuples(packed)) == bag([(*r, dt.date(2023, 1, 5), 3000000000, 0.1) for r in ODD * 2])


def test_few_duplicates_are_removed_like_many(spark):
    acme = ("Acme", "Oslo", "Food", 1, None, "1/5/2023", "Seed", "Norway", 5)
    rows = [*ODD, acme, ("ACME", *acme[1:]), ("Ácme", *acme[1:]), acme, ("Acme ", *acme[1:]), (None, *acme[1:]), (None,) * 9]
    frame = layoffs_frame(spark, rows)
    want = bag([*ODD, ("ACME", *acme[1:]), ("Acme ", *acme[1:]), (None, *acme[1:])])
    assert bag(tuples(deduplicate(frame))) == want
    assert bag(tuples(deduplicate_few(frame))) == want
    assert bag(tuples(deduplicate(frame, within=("funds_raised_millions",)))) == want
