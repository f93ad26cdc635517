"""Nowcast of monthly totals and shutdown alerts, on made-up reports with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from attrition.operators import feed as fd
from attrition.sources.tables import FEED_SCHEMA


def feed(spark, reports):
    """Reports given as (feed_id, event, (month, day) of arrival in 2022, date, total, percentage)."""
    rows = []
    for number, event, (month, day), date, total, share in reports:
        own = {"feed_id": number, "event_ref": event, "received_at": datetime(2022, month, day, tzinfo=timezone.utc), "date": date, "total_laid_off": total}
        rows.append(tuple((own | {"percentage_laid_off": share, "company": f"c{number}"}).get(name) for name in FEED_SCHEMA.names))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_months_grow_as_earlier_ones_did(spark):
    reports = [
        (1, "a", (1, 9), "1/5/2022", 10, None), (2, "a", (2, 9), "1/5/2022", 20, None),  # revised a month later
        (3, "b", (3, 1), "1/15/2022", 10, None),  # two months late
        (4, "c", (2, 3), "2/1/2022", 9, None), (5, "c", (2, 4), "2/1/2022", 5, None),  # revised within the month
        (6, "d", (3, 5), "3/4/2022", 6, None), (6, "d", (3, 5), "3/4/2022", 6, None),  # delivered twice
        (7, "e", (1, 1), "3/1/2022", 50, None), (8, "e", (2, 1), None, 50, None),  # lost its date before its month came
        (9, "f", (3, 1), "5/1/2022", 1, None), (10, "g", (3, 1), "soon", 1, None),
    ]
    found = sorted(tuple(r) for r in fd.nowcast_months(feed(spark, reports)).collect())
    assert [r[:3] for r in found] == [("2022-01", 2, 30), ("2022-02", 1, 5), ("2022-03", 0, 6)]
    assert [r[3] for r in found] == pytest.approx([30, 5 * 30 / 20, 6 * 25 / 15 * 30 / 20])
    assert fd.nowcast_months(feed(spark, reports).limit(0)).collect() == []
