"""Operators over the feed of arriving layoff reports.

The feed is append-only and delivered at least once: a delivery (``feed_id``)
can arrive several times, identical in every column, and an event
(``event_ref``) can be revised by later deliveries.  These operators turn it
into one row per delivery, split valid from unreadable dates, keep the latest
version of each event (an upsert that gives the same table however the feed
is cut into batches), and summarize delivery quality and lateness.

Every operator is a DataFrame transformation.  Groups are small (an event has
a handful of deliveries) or few (four channels), and all summaries aggregate
map-side before shuffling, so a channel holding most of the feed costs no
more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.dates import names_no_day, parse_mdy
from attrition.sources.tables import EVENT_COLUMNS

BAD_DATE = "bad_date"
SECONDS_PER_DAY = 86400
MICROS_PER_HOUR = 3_600_000_000


def distinct_deliveries(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each delivery once.  Repeats of a ``feed_id`` are identical, so whole rows are compared.

    With ``columns``, only ``feed_id`` and those columns are kept before the
    comparison, so the scan reads just them.  Grouping is a hash aggregate
    with map-side combine: a delivery repeated many times leaves each map
    task as one row.
    """
    if columns is not None:
        feed = feed.select("feed_id", *[c for c in columns if c != "feed_id"])
    return feed.distinct()


def date_is_bad(c: Column | str = "date") -> Column:
    """True for non-NULL date text that is not a valid month/day/year date."""
    return names_no_day(c)


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose date is NULL or valid, with the date typed as a calendar day."""
    return deliveries.filter(~date_is_bad("date")).withColumn("date", parse_mdy("date"))


def quarantined_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose date text is not a date, with the text as delivered and the reason."""
    return deliveries.filter(date_is_bad("date")).select(
        "feed_id", "event_ref", "received_at", F.col("date").alias("date_text"), F.lit(BAD_DATE).alias("reason")
    )


def latest_versions(deliveries: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``event_ref``: the delivery received last, the largest ``feed_id`` breaking ties.

    The choice depends only on the rows, not on their order, so merging a
    later batch into an earlier result gives the same table as one pass over
    both (see :func:`upsert_latest`).  Spark plans the ``row_number() == 1``
    filter with a partial group limit before the shuffle, so each map task
    sends at most one row per event.  ``within`` names columns that are a
    function of ``event_ref`` (such as a hash bucket) to partition by as well,
    so that rows already clustered by them need no further shuffle.
    """
    spec = Window.partitionBy(*within, "event_ref").orderBy(F.col("received_at").desc(), F.col("feed_id").desc())
    return deliveries.withColumn("_rn", F.row_number().over(spec)).filter(F.col("_rn") == 1).drop("_rn")


def upsert_latest(target: DataFrame, batch: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Merge a batch of deliveries into a table of latest versions, keyed by ``event_ref``.

    With ``within`` (columns that are functions of ``event_ref``), rows are
    first clustered by those columns, so each cluster's rows end in one task.
    """
    rows = target.unionByName(batch)
    if within:
        rows = rows.repartition(*within)
    return latest_versions(rows, within)


def revision_history(deliveries: DataFrame) -> DataFrame:
    """Per event: deliveries, first and last arrival, first and last headcount, and whether it changed.

    Deliveries of an event are ordered by (received_at, feed_id).  ``changed``
    compares the smallest and largest struct of the nine event columns, which
    are equal exactly when all deliveries agree (NULL counting as a value), so
    no distinct count is needed.
    """
    order = F.struct("received_at", "feed_id")
    event = F.struct(*EVENT_COLUMNS)
    return deliveries.groupBy("event_ref").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by("total_laid_off", order).alias("first_total"),
        F.max_by("total_laid_off", order).alias("last_total"),
        (~F.min(event).eqNullSafe(F.max(event))).alias("changed"),
    )


def repeats_by_source(feed: DataFrame) -> DataFrame:
    """Per channel: rows, distinct deliveries, repeats (rows minus deliveries) and distinct events.

    Three hash aggregates, each shrinking the data: rows per delivery, then
    per (channel, event), then per channel.  No distinct-count expansion.
    """
    per_delivery = feed.groupBy("source", "event_ref", "feed_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_event = per_delivery.groupBy("source", "event_ref").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_deliveries")
    )
    per_source = per_event.groupBy("source").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_deliveries").cast("long").alias("deliveries"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )
    return per_source.select(
        "source", "rows", "deliveries", (F.col("rows") - F.col("deliveries")).alias("repeats"), "events"
    )


def lag_micros(received_at: str = "received_at", date: str = "date") -> Column:
    """Microseconds from 00:00 UTC of the event date to the arrival; negative if it arrived earlier."""
    return F.unix_micros(F.col(received_at)) - F.unix_date(F.col(date)).cast("long") * F.lit(
        SECONDS_PER_DAY * 1_000_000
    )


def late_arrivals(valid: DataFrame, late_days: int = 30) -> DataFrame:
    """Per event month: deliveries, those arriving more than ``late_days`` days after the event day, and the share."""
    dated = valid.filter(F.col("date").isNotNull())
    late = lag_micros() > F.lit(late_days * SECONDS_PER_DAY * 1_000_000)
    per_month = dated.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(late.cast("long")).alias("late_deliveries")
    )
    return per_month.select(
        "month",
        "deliveries",
        F.col("late_deliveries").cast("long").alias("late_deliveries"),
        (F.col("late_deliveries") / F.col("deliveries")).cast("double").alias("late_share"),
    )


def arrival_lag_quantiles(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per channel: deliveries and approximate median and 90th percentile of arrival lag in hours.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries of map tasks, so no delay is sorted exactly.  Its rank error is
    at most 1/``accuracy`` of the group, and every result is an observed lag.
    """
    dated = valid.filter(F.col("date").isNotNull())
    hours = (lag_micros() / F.lit(float(MICROS_PER_HOUR))).alias("_lag")
    q = dated.select("source", hours).groupBy("source").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("_lag", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "source",
        "deliveries",
        F.col("_q")[0].cast("double").alias("p50_lag_hours"),
        F.col("_q")[1].cast("double").alias("p90_lag_hours"),
    )


def restatements(valid: DataFrame) -> DataFrame:
    """Per event month: how far the latest reported totals moved from the first reports.

    Each event's deliveries are ordered by (received_at, feed_id); its month
    is that of its latest version's date, and events whose latest date is
    NULL are left out.  One row per month: events, revised_events (more than
    one delivery), first_total_sum and latest_total_sum (sums of the first
    and of the latest reported head counts, NULL when all are NULL), and
    restatement, their difference.  One aggregation per event (map-side
    combined), then one per month.
    """
    order = F.struct("received_at", "feed_id")
    per_event = valid.groupBy("event_ref").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.min_by("total_laid_off", order).alias("_first"),
        F.max_by("total_laid_off", order).alias("_last"),
        F.max_by("date", order).alias("_date"),
    )
    per_month = per_event.filter(F.col("_date").isNotNull()).groupBy(
        F.date_format("_date", "yyyy-MM").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("_deliveries") > 1).cast("long")).alias("revised_events"),
        F.sum("_first").alias("first_total_sum"),
        F.sum("_last").alias("latest_total_sum"),
    )
    return per_month.select(
        "month",
        "events",
        F.col("revised_events").cast("long").alias("revised_events"),
        F.col("first_total_sum").cast("long").alias("first_total_sum"),
        F.col("latest_total_sum").cast("long").alias("latest_total_sum"),
        (F.col("latest_total_sum") - F.col("first_total_sum")).cast("long").alias("restatement"),
    )


def _month_no(day: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def nowcast_months(feed: DataFrame) -> DataFrame:
    """Per event month: what is known now, and what it should grow to once late and revised reports are in.

    A month's growth from one age to the next is what all earlier months grew at that age (the
    chain-ladder estimate).  Each event adds its head count in the month that a version of it
    arrives and takes it back when the next version does, so one pass gives the totals as they
    stood at the end of every month.  After that only pairs of months are left.  Reports without
    an arrival time are ignored.
    """
    arrived = _month_no(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / SECONDS_PER_DAY).cast("int")))
    feed = feed.filter(F.col("received_at").isNotNull())
    now = feed.agg(F.max(arrived)).first()[0]
    order = Window.partitionBy("event_ref").orderBy("received_at", "feed_id")
    valid = valid_deliveries(distinct_deliveries(feed, ["event_ref", "received_at", "date", "total_laid_off"]))
    versions = valid.select("date", F.coalesce("total_laid_off", F.lit(0)).cast("long").alias("_total"), arrived.alias("_from"), F.lead(arrived).over(order).alias("_until"))
    changes = F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("events"), F.col("_total").alias("total")),
        F.struct(F.col("_until").alias("at"), F.lit(-1).alias("events"), (-F.col("_total")).alias("total")),
    )
    moved = versions.filter("date IS NOT NULL AND NOT _from <=> _until").select(_month_no(F.col("date")).alias("_month"), F.inline(changes)).filter("at IS NOT NULL")
    moved = moved.groupBy("_month", "at").agg(F.sum("events").alias("events"), F.sum("total").alias("total")).filter(F.col("_month") <= F.lit(now))
    ends = moved.select("_month").distinct().select("_month", F.explode(F.sequence("_month", F.lit(now).cast("int"))).alias("at"), F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("total"))
    so_far = Window.partitionBy("_month").orderBy("at")
    known = moved.unionByName(ends).groupBy("_month", "at").agg(F.sum("events").alias("events"), F.sum("total").alias("total")).select(
        "_month", (F.col("at") - F.col("_month")).alias("age"), F.sum("events").over(so_far).alias("events"), F.sum("total").over(so_far).alias("total")
    ).filter("age >= 0")

    later = F.lead("total").over(Window.partitionBy("_month").orderBy("age"))
    steps = known.withColumn("_later", later).filter("_later IS NOT NULL").groupBy("age").agg(F.sum("total").alias("_total"), F.sum("_later").alias("_later"))
    growth = F.when(F.col("_total") == 0, F.lit(1.0)).otherwise(F.col("_later") / F.col("_total"))
    onward = F.product(growth).over(Window.orderBy(F.desc("age")))  # one row per age in months
    current = known.filter((F.col("_month") + F.col("age") == F.lit(now)) & (F.col("events") > 0))
    month = F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1)
    return current.join(steps.select("age", onward.alias("_onward")), "age", "left").select(
        month.alias("month"), "age", F.col("total").alias("known_total"), (F.col("total") * F.coalesce("_onward", F.lit(1.0))).alias("expected_total")
    )
