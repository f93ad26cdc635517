"""Subtotals, rounds, trends, profiles and reconciliation on made-up rows, with answers worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from attrition.operators import drilldown as dd

CLEAN = "company string, location string, country string, industry string, date date, total_laid_off int, percentage_laid_off string"
ROWS = [
    ("Acme", "Oslo", "Norway", "Food", date(2022, 1, 1), 5, "0.1"),
    ("ACME", "Oslo", "norway", None, date(2022, 1, 31), None, "n/a"),
    ("acme", "Oslo", "Norway", "food", date(2022, 3, 3), 7, "1.0"),
    ("Beta", None, None, "Food", date(2023, 1, 9), 2, None),
    (None, "Rome", "Italy", "Media", None, 9, "1"),
]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(ROWS, CLEAN)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_missing_values_are_told_from_subtotals(clean):
    found = rows(dd.subtotals(clean, ["country", "industry"]))
    level = lambda name: [r[1:] for r in found if r[0] == name]
    assert level("") == [(None, None, None, 5, 2, 23)]
    assert level("country") == [("Italy", None, None, 1, 0, 9), ("Norway", None, None, 3, 1, 12), (None, None, None, 1, 1, 2)]
    assert level("industry,year") == [(None, "Food", 2022, 2, 1, 12), (None, "Food", 2023, 1, 1, 2), (None, "Media", None, 1, 0, 9), (None, None, 2022, 1, 1, None)]
    assert len({r[0] for r in found}) == 8 and all(sum(r[4] for r in found if r[0] == name) == 5 for name in {r[0] for r in found})


def test_thirty_days_end_no_round_and_thirty_one_do(clean):
    assert rows(dd.rounds(clean)) == [
        ("ACME", 1, date(2022, 1, 1), date(2022, 1, 31), 2, 5, None, False),
        ("ACME", 2, date(2022, 3, 3), date(2022, 3, 3), 1, 7, 31, True),
        ("Beta", 1, date(2023, 1, 9), date(2023, 1, 9), 1, 2, None, False),
    ]
    assert [r[1:3] for r in rows(dd.rounds(clean, 29))][:3] == [(1, date(2022, 1, 1)), (2, date(2022, 1, 31)), (3, date(2022, 3, 3))]


def test_every_industry_has_every_month(clean):
    found = rows(dd.month_trend(clean, "industry"))
    food = [r[1:] for r in found if r[0] == "Food"]
    assert len(found) == 26 and len(food) == 13
    assert food[:4] == [("2022-01", 1, 5, None, None), ("2022-02", 0, 0, None, None), ("2022-03", 1, 7, None, 4.0), ("2022-04", 0, 0, None, 7 / 3)]
    assert food[-1] == ("2023-01", 1, 2, 5, 2 / 3)


def test_profile_of_each_column(spark):
    raw = spark.createDataFrame([("b", 1), (" B", None), ("", 2), ("  ", 2), (None, 10), ("é", 10), ("e", None)], "name string, n int")
    assert rows(dd.column_profile(raw)) == [(1, "name", 7, 1, 2, 6, 3, "", 1), (2, "n", 7, 2, 0, 3, 3, "10", 2)]
    assert rows(dd.column_profile(raw.limit(0))) == [(1, "name", 0, 0, 0, 0, 0, None, 0), (2, "n", 0, 0, 0, 0, 0, None, 0)]


def test_one_match_on_the_other_side_is_enough(spark, clean):
    other = spark.createDataFrame([("áCME", "OSLO", date(2022, 1, 1)), ("Beta", None, date(2023, 1, 9)), (None, "Rome", date(2020, 1, 1))], "company string, location string, date date")
    twice = clean.unionByName(clean)
    assert [r[:1] + r[4:5] for r in rows(dd.missing_from_other(twice, other, ["company", "location"], ["date"]))] == [
        ("ACME", date(2022, 1, 31)), ("ACME", date(2022, 1, 31)), ("acme", date(2022, 3, 3)), ("acme", date(2022, 3, 3)), (None, None), (None, None)]


def test_empty_tables(clean):
    none = clean.limit(0)
    assert rows(dd.subtotals(none, ["country", "industry"])) == [("", None, None, None, 0, 0, None)]
    assert rows(dd.rounds(none)) == rows(dd.month_trend(none, "industry")) == []
