"""Waits, merged reports and near matches on made-up rows, with answers worked out by hand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from attrition.operators import followups as fu

ROUNDS = "company string, round_no int, first_date date, last_date date, full_layoff boolean"
CLEAN = "company string, location string, date date, total_laid_off int, percentage_laid_off string, stage string"
EVENTS = "event_ref string, company string, location string, date date"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n):
    return date(2022, 1, n)


def test_companies_still_waiting_count_as_at_risk(spark):
    found = [
        ("a", 1, day(1), day(2), False), ("a", 2, day(12), day(12), True),  # waited 10 days; the second closed it
        ("b", 1, day(1), day(1), False), ("b", 2, day(21), day(31), False),  # waited 20 days, then 0 days until the end
        ("c", 1, day(16), day(16), False),  # still waiting after 15 days
        ("d", 1, day(3), day(3), True),
    ]
    waits = fu.waits_between_rounds(spark.createDataFrame(found, ROUNDS))
    assert rows(waits) == [(1, 10, 3, 1, 1 - 1 / 3), (1, 20, 1, 1, 0.0)]
    assert rows(fu.waits_between_rounds(spark.createDataFrame([], ROUNDS))) == []


def test_partial_reports_merge_and_contradictions_stay(spark):
    found = [
        ("Café", "Oslo", day(1), 5, None, None), ("CAFE", "oslo", day(1), None, "1.0", "Seed"), ("Cafe", "Oslo", day(1), 5, "1", None),
        ("Beta", None, day(1), 5, None, None), ("beta", None, day(1), 6, None, "Seed"),
        ("Beta", "Rome", day(1), None, "n/a", None), ("Beta", "Rome", day(1), None, "N/A", None),
        ("Beta", "Bonn", day(1), None, "n/a", None), ("Beta", "Bonn", day(1), None, "0.5", None),
        (None, "Rome", day(1), 1, None, None), (None, "Rome", day(1), 1, None, None), ("Gone", "Rome", None, 1, None, None),
    ]
    merged = rows(fu.merge_reports(spark.createDataFrame(found, CLEAN)))
    assert merged == sorted(
        [("CAFE", "Oslo", day(1), 5, "1", "Seed", 3, False), ("Beta", "Rome", day(1), None, "N/A", None, 2, False)]
        + [(*r, 1, True) for r in found[3:5] + found[7:9]]
        + [(*r, 1, False) for r in found[9:]],
        key=str,
    )
    assert sum(r[6] for r in merged) == len(found)


def test_the_nearest_event_explains_a_missing_one(spark):
    missing = [("near", "Acmé", "Oslo", day(10)), ("tie", "acme", "Rome", day(14)), ("far", "Acme", None, day(30)), ("none", None, "Oslo", day(10)), ("undated", "Acme", "Oslo", None)]
    missing += [("place", "Beta", "OSLO", day(5)), ("place", "Beta", "OSLO", day(5)), ("unplaced", "Beta", None, day(5))]
    others = [("Acme", "Rome", day(12)), ("ACME", "Bonn", day(16)), ("Acme", "Oslo", day(3)), ("Acme", "Aden", day(22)), (None, "Oslo", day(10))]
    others += [("Beta", "Bonn", day(4)), ("Beta", None, day(4)), ("beta", "Oslo", day(6)), ("Beta", "oslo", day(6))]
    found = fu.nearest_events(spark.createDataFrame(missing, EVENTS), spark.createDataFrame([("x", *r) for r in others], EVENTS))
    assert sorted((r[0], *r[4:]) for r in rows(found)) == [
        ("far", None, None, None), ("near", day(12), "Rome", 2), ("none", None, None, None), ("place", day(6), "Oslo", 1), ("place", day(6), "Oslo", 1),
        ("tie", day(12), "Rome", 2), ("undated", None, None, None), ("unplaced", day(4), None, 1),
    ]


def test_nearest_events_are_found_on_every_day_of_the_calendar(spark):
    days = spark.range(300).select(F.concat(F.lit("Firm "), "id").alias("company"), F.lit("Austin").alias("location"), F.date_add(F.lit("2021-12-01").cast("date"), F.col("id").cast("int")).alias("date"))
    for apart, found in ((7, 300), (-7, 300), (8, 0), (-8, 0)):
        others = days.withColumn("date", F.date_add("date", apart))
        assert fu.nearest_events(days, others).filter(F.col("days_apart") == abs(apart)).count() == found
