"""A kept clean feed table with its quarantine, and the replay of reports whose date can still be read.

Both tables live under one root.  Landing deliveries and replaying the quarantine each write new
versions and commit them together, so a run that stops half way changes nothing, and a repeated
run finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from attrition.functions.dates import recover_day
from attrition.operators import feed as fd
from attrition.plans.clean import complete_typed, standardize_typed
from attrition.plans.feed_jobs import QUARANTINE_FEED_DATES_SQL, VALIDATE_FEED_SQL
from attrition.session import fresh_location, materialize
from attrition.sources.tables import EVENT_COLUMNS, FEED_SCHEMA, read_feed
from attrition.streaming.feed_stream import VersionedTables

STANDARDIZED, HELD_BACK = "standardized_events", "held_back_deliveries"
TYPED_SCHEMA = StructType([StructField(f.name, DateType() if f.name == "date" else f.dataType) for f in FEED_SCHEMA.fields])


class CleanFeed:
    """The latest standardized version of each event, and the deliveries held back for their date."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = VersionedTables(spark, root)

    def _store(self, readable: DataFrame, held: DataFrame) -> DataFrame:
        """Merge typed deliveries into the events and replace the quarantine; return the events."""
        versions = self.tables.committed(STANDARDIZED)
        number = versions[-1][0] + 1 if versions else 0
        new = standardize_typed(readable).select(*TYPED_SCHEMA.names)
        events_at, events = self.tables.write(number, STANDARDIZED, fd.upsert_latest(self.tables.latest(STANDARDIZED, TYPED_SCHEMA), new))
        held_at, _ = self.tables.write(number, HELD_BACK, held.select(*FEED_SCHEMA.names))
        self.tables.commit([(number, STANDARDIZED, events_at, None), (number, HELD_BACK, held_at, None)])
        return events

    def land(self, feed: DataFrame) -> None:
        """Merge a batch of deliveries; those with unreadable dates join the quarantine."""
        deliveries = fd.distinct_deliveries(feed)
        held = self.held_back().unionByName(deliveries.filter(fd.date_is_bad("date"))).distinct()
        self._store(fd.valid_deliveries(deliveries), held)

    def replay(self) -> DataFrame:
        """Bring held-back deliveries whose date names one day into the events; the others stay held back.

        Returns one row per delivery that was held back, with the recovered ``date`` and whether it
        was ``applied``, that is, became the latest version of its event.
        """
        held = self.held_back().withColumn("_day", recover_day("date"))
        found = held.filter(F.col("_day").isNotNull())
        events = self._store(found.withColumn("date", F.col("_day")).drop("_day"), held.filter(F.col("_day").isNull()))
        current = events.select(F.col("event_ref").alias("_event"), F.col("feed_id").alias("_feed"))
        joined = held.join(current, (F.col("event_ref") == F.col("_event")) & (F.col("feed_id") == F.col("_feed")), "left")
        return joined.select("feed_id", "event_ref", "received_at", F.col("date").alias("date_text"), F.col("_day").alias("date"), F.col("_feed").isNotNull().alias("applied"))

    def held_back(self) -> DataFrame:
        return self.tables.latest(HELD_BACK, FEED_SCHEMA)

    def events(self) -> DataFrame:
        """The clean table: standardized events, with what depends on other events filled in."""
        return complete_typed(self.tables.latest(STANDARDIZED, TYPED_SCHEMA).select("event_ref", "received_at", *EVENT_COLUMNS))


def replay_quarantined_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined deliveries with the day that their date text still names, brought into a kept clean feed table."""
    kept = CleanFeed(spark, fresh_location(spark, "clean_feed"))
    kept.land(read_feed(spark, data_dir))
    return materialize(kept.replay(), "replayed_deliveries")


_TEXT = "regexp_replace(trim(date_text, ' '), ' +([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$', '')"
_NUMBER = [f"try_cast(split_part(t, '/', {i}) AS INTEGER)" for i in (1, 2, 3)]
_YEAR = f"{_NUMBER[2]} + CASE WHEN length(split_part(t, '/', 3)) = 4 THEN 0 WHEN {_NUMBER[2]} < 70 THEN 2000 ELSE 1900 END"
_DAY = (
    "CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t AS DATE) "
    "WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})') THEN try_cast(printf('%04d-%02d-%02d', "
    f"{_YEAR}, CASE WHEN {_NUMBER[0]} > 12 THEN {_NUMBER[1]} ELSE {_NUMBER[0]} END, "
    f"CASE WHEN {_NUMBER[0]} > 12 THEN {_NUMBER[0]} ELSE {_NUMBER[1]} END) AS DATE) END"
)
REPLAY_QUARANTINED_FEED_SQL = (
    f"WITH held AS (SELECT *, {_DAY} AS day FROM (SELECT *, {_TEXT} AS t FROM ({QUARANTINE_FEED_DATES_SQL}))), "
    f"readable AS (SELECT event_ref, received_at, feed_id FROM ({VALIDATE_FEED_SQL}) "
    "UNION ALL SELECT event_ref, received_at, feed_id FROM held WHERE day IS NOT NULL), "
    "latest AS (SELECT event_ref, max((received_at, feed_id)) AS last FROM readable GROUP BY 1) "
    "SELECT feed_id, h.event_ref, received_at, date_text, day AS \"date\", day IS NOT NULL AND (received_at, feed_id) = last AS applied "
    "FROM held h LEFT JOIN latest l ON l.event_ref = h.event_ref"
)
