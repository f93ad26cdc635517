"""Replay of quarantined reports, on made-up deliveries with answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

from attrition.functions.dates import recover_day
from attrition.plans.replay_jobs import CleanFeed
from attrition.sources.tables import FEED_SCHEMA

DAYS = {
    "3/6/21": date(2021, 3, 6), " 3/06/2023 ": date(2023, 3, 6), "2023-03-06": date(2023, 3, 6), "13/1/2022": date(2022, 1, 13),
    "3/6/2023 9:05": date(2023, 3, 6), "2023-03-06  23:59:59": date(2023, 3, 6), "1/2/70": date(1970, 1, 2), "1/2/69": date(2069, 1, 2),
    "2/30/2023": None, "13/13/2022": None, "3/6/2023 24:00": None, "3/6/2023 9:5": None, "3/6/2023T09:05": None, "2023-3-6": None,
    "3/6/203": None, "0/1/2022": None, "3/6/21\n": None, "\t3/6/21": None, "unknown": None, "": None, None: None,
}


def test_untidy_text_still_names_a_day(spark):
    found = spark.createDataFrame([(t,) for t in DAYS], "t string").select("t", recover_day("t").alias("d")).collect()
    assert {r.t: r.d for r in found} == DAYS


def test_replay_keeps_the_latest_version_and_changes_nothing_twice(spark, scratch_dir):
    reports = [
        (1, "a", 1, "1/5/2022", 10), (2, "a", 2, "1/6/22", 20),  # the later one is recovered
        (3, "b", 1, "1/6/22", 10), (4, "b", 2, "1/5/2022", 20),  # a valid report came later
        (5, "c", 1, "2022-01-07", 5), (6, "c", 2, "14/1/2022", 6), (7, "d", 1, "soon", 7), (7, "d", 1, "soon", 7),
    ]
    rows = []
    for number, event, day, text, total in reports:
        own = {"feed_id": number, "event_ref": event, "received_at": datetime(2022, 2, day, tzinfo=timezone.utc), "date": text, "total_laid_off": total, "company": f" {event}"}
        rows.append(tuple(own.get(name) for name in FEED_SCHEMA.names))
    kept = CleanFeed(spark, f"{scratch_dir}/clean")
    kept.land(spark.createDataFrame(rows, FEED_SCHEMA))
    found = {r.feed_id: (r.date, r.applied) for r in kept.replay().collect()}
    assert found == {2: (date(2022, 1, 6), True), 3: (date(2022, 1, 6), False), 5: (date(2022, 1, 7), False), 6: (date(2022, 1, 14), True), 7: (None, False)}
    events = lambda: sorted((r.event_ref, r.company, r.date, r.total_laid_off) for r in kept.events().collect())
    want = [("a", "a", date(2022, 1, 6), 20), ("b", "b", date(2022, 1, 5), 20), ("c", "c", date(2022, 1, 14), 6)]
    assert events() == want
    assert [(r.feed_id, r.applied) for r in kept.replay().collect()] == [(7, False)]
    assert events() == want and [r.feed_id for r in kept.held_back().collect()] == [7]
    kept.land(spark.createDataFrame(rows, FEED_SCHEMA))  # the same batch again
    kept.replay()
    assert events() == want and [r.feed_id for r in kept.held_back().collect()] == [7]
