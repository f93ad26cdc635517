"""Jobs over the arriving feed: validate, quarantine, upsert by event, land, clean, stream, summarize.

Each job reads the feed (and, where named, the layoffs snapshot) from a
folder with the declared schema.  Jobs that keep tables write them to fresh
folders under the session workspace and return what was stored.

Beside each job whose result SQL can state is its reference SQL (DuckDB
dialect over views named ``layoff_feed`` and ``layoffs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.text import ci, trim_spaces
from attrition.operators import feed as fd
from attrition.plans.clean import complete_typed, standardize_typed
from attrition.session import fresh_location
from attrition.sources.tables import (
    EVENT_COLUMNS,
    FEED_SCHEMA,
    read_feed,
    table_path,
    write_table,
)
from attrition.sources.snapshot import LayoffSnapshot
from attrition.streaming.feed_stream import (
    BUCKET,
    VersionedTables,
    current_latest,
    current_partials,
    maintain_latest,
    run_distinct_deliveries,
    run_shutdown_alerts,
)

EVENT_VERSIONS = "event_versions"

_NINE = ", ".join(f'"{c}"' if c == "date" else c for c in EVENT_COLUMNS)
_VALID_DATE = (
    "(regexp_full_match(\"date\", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "AND try_strptime(\"date\", '%m/%d/%Y') IS NOT NULL)"
)
_DELIVERIES_SQL = "SELECT DISTINCT * FROM layoff_feed"
_VALID_SQL = (
    "SELECT feed_id, event_ref, received_at, source, company, location, industry, total_laid_off, "
    "percentage_laid_off, CAST(try_strptime(\"date\", '%m/%d/%Y') AS DATE) AS \"date\", stage, country, "
    f'funds_raised_millions FROM ({_DELIVERIES_SQL}) WHERE "date" IS NULL OR {_VALID_DATE}'
)
_LATEST_VALID_SQL = (
    f"SELECT * FROM ({_VALID_SQL}) QUALIFY row_number() OVER (PARTITION BY event_ref "
    "ORDER BY received_at DESC, feed_id DESC) = 1"
)


def deliveries(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Each delivery of the feed once, optionally with only ``columns`` (and ``feed_id``)."""
    return fd.distinct_deliveries(read_feed(spark, data_dir), columns)


# --- validation -------------------------------------------------------------


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery once, with a valid or NULL date typed as a day; unreadable dates are quarantined.

    The quarantined deliveries are written to their own table first (see
    :func:`quarantine_feed_dates`); the valid ones are returned for cleaning.
    """
    quarantine_feed_dates(spark, data_dir)
    return fd.valid_deliveries(deliveries(spark, data_dir))


VALIDATE_FEED_SQL = _VALID_SQL


def quarantine_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose date text is not a date, written to a new quarantine table and read back."""
    bad = fd.quarantined_deliveries(deliveries(spark, data_dir, ["event_ref", "received_at", "date"]))
    return write_table(bad, fresh_location(spark, "feed_quarantine"))


QUARANTINE_FEED_DATES_SQL = (
    "SELECT feed_id, event_ref, received_at, \"date\" AS date_text, 'bad_date' AS reason "
    f'FROM ({_DELIVERIES_SQL}) WHERE "date" IS NOT NULL AND NOT coalesce({_VALID_DATE}, false)'
)


# --- upsert by event --------------------------------------------------------


def land_latest_versions(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into the latest event versions stored under ``root``; return the stored table.

    The first batch starts the table.  Batches may come in any order, overlap
    or repeat.  One that stops half way leaves the table as it was.
    """
    tables = VersionedTables(spark, root)
    versions = tables.committed(EVENT_VERSIONS)
    number = versions[-1][0] + 1 if versions else 0
    merged = fd.upsert_latest(tables.latest(EVENT_VERSIONS, FEED_SCHEMA), batch.select(*FEED_SCHEMA.names))
    location, latest = tables.write(number, EVENT_VERSIONS, merged)
    tables.commit([(number, EVENT_VERSIONS, location, None)])
    return latest


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of every event, as :func:`land_latest_versions` stores it for the whole feed."""
    latest = land_latest_versions(spark, fresh_location(spark, "feed_latest"), read_feed(spark, data_dir))
    return latest.select("event_ref", "feed_id", "received_at", "source", *EVENT_COLUMNS)


LATEST_EVENT_VERSIONS_SQL = (
    f"SELECT event_ref, feed_id, received_at, source, {_NINE} FROM ({_DELIVERIES_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY received_at DESC, feed_id DESC) = 1"
)


def feed_batch_events(feed: DataFrame) -> DataFrame:
    """The nine event columns of the latest valid delivery of each event in a feed batch, date as text."""
    readable = fd.distinct_deliveries(feed).filter(~fd.date_is_bad("date"))
    return fd.latest_versions(readable).select(*EVENT_COLUMNS)


def clean_feed_batch_to_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A layoffs snapshot holding the raw rows plus the batch's latest valid event rows.

    The snapshot starts with the layoffs table where it lies, and only the
    feed batch is written, under its content id; appending the same batch
    again adds nothing.
    """
    snapshot = LayoffSnapshot.over(spark, table_path(data_dir, "layoffs"), fresh_location(spark, "layoffs_snapshot"))
    snapshot.append_batch(feed_batch_events(read_feed(spark, data_dir)))
    return snapshot.read()


CLEAN_FEED_BATCH_TO_LAYOFFS_SQL = (
    f"SELECT {_NINE} FROM layoffs UNION ALL SELECT {_NINE} FROM ({_DELIVERIES_SQL}) "
    f'WHERE "date" IS NULL OR {_VALID_DATE} '
    "QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY received_at DESC, feed_id DESC) = 1"
)


# --- cleaning the feed ------------------------------------------------------


def incremental_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a clean event table current from the feed, batch by batch, restartable; return the final table.

    The stream's checkpoint and commit log live under a new folder in the
    workspace; running again over the same folders resumes where it stopped.
    """
    clean = run_incremental_clean(spark, table_path(data_dir, "layoff_feed"), fresh_location(spark, "feed_events"))
    return write_table(clean, fresh_location(spark, "feed_clean"))


def run_incremental_clean(
    spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run (or resume) the incremental clean of the feed at ``feed_path`` with state under ``root``.

    Deliveries are standardized one by one and upserted by event into a table
    bucketed by event, so a batch rewrites only the buckets of its own events
    and a company's events are spread over all of them.  What depends on other
    events, the industry fill, is resolved when the table is read: a company
    that learns its industry changes none of its stored events.
    """
    tables = maintain_latest(
        spark,
        feed_path,
        root,
        f"{root}/_checkpoint",
        max_files_per_trigger=max_files_per_trigger,
        prepare=standardize_typed,
    )
    return complete_typed(current_latest(tables).select("event_ref", "received_at", *EVENT_COLUMNS))


def _clean_steps_sql(src: str) -> str:
    """Steps 2-9 of the cleaning over ``src`` (event_ref, received_at and nine columns, typed date)."""
    cols = "event_ref, received_at, company, location, industry, total_laid_off, percentage_laid_off, " \
        '"date", stage, country, funds_raised_millions'
    s2 = f"SELECT * REPLACE (trim(company, ' ') AS company) FROM ({src})"
    s3 = (
        "SELECT * REPLACE (CASE WHEN lower(strip_accents(industry)) LIKE 'crypt%' THEN 'Crypto' "
        f"ELSE industry END AS industry) FROM ({s2})"
    )
    s4 = (
        "SELECT * REPLACE (CASE WHEN lower(strip_accents(country)) LIKE 'united stat%' THEN rtrim(country, '.') "
        f"ELSE country END AS country) FROM ({s3})"
    )
    s6 = f"SELECT * REPLACE (nullif(industry, '') AS industry) FROM ({s4})"
    s7 = (
        f"WITH s6 AS ({s6}), d AS (SELECT lower(strip_accents(company)) AS k, min(industry) AS donor FROM s6 "
        "WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1) "
        "SELECT s6.* REPLACE (coalesce(s6.industry, d.donor) AS industry) FROM s6 LEFT JOIN d "
        "ON lower(strip_accents(s6.company)) = d.k"
    )
    s8 = f"SELECT * FROM ({s7}) WHERE NOT (total_laid_off IS NULL AND percentage_laid_off IS NULL)"
    s9 = (
        "SELECT * REPLACE (CASE WHEN lower(strip_accents(company)) LIKE 'bally%' THEN 'Travel' "
        f"ELSE industry END AS industry) FROM ({s8})"
    )
    return f"SELECT {cols} FROM ({s9})"


INCREMENTAL_CLEAN_FEED_SQL = _clean_steps_sql(_LATEST_VALID_SQL)


# --- streams ----------------------------------------------------------------


def stream_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream, each delivery written once to a new table; returns the table."""
    root = fresh_location(spark, "feed_distinct")
    return run_distinct_deliveries(
        spark, table_path(data_dir, "layoff_feed"), f"{root}/table", f"{root}/_checkpoint"
    )


STREAM_DISTINCT_DELIVERIES_SQL = _DELIVERIES_SQL


def monthly_event_totals(latest: DataFrame) -> DataFrame:
    """Per event month: events and their total headcount, over the latest dated version of each event."""
    return combine_monthly(monthly_partial(latest.withColumn(BUCKET, F.lit(0))))


def monthly_partial(latest: DataFrame) -> DataFrame:
    """Per bucket and event month: events and summed headcount of the bucket's latest dated versions."""
    dated = latest.filter(F.col("date").isNotNull())
    return dated.groupBy(BUCKET, F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("total_laid_off").alias("total_laid_off_sum")
    )


def combine_monthly(partials: DataFrame) -> DataFrame:
    return partials.groupBy("month").agg(
        F.sum("events").cast("long").alias("events"), F.sum("total_laid_off_sum").cast("long").alias("total_laid_off_sum")
    )


def company_event_totals(latest: DataFrame) -> DataFrame:
    """Per company group (trimmed, ignoring case and accents): events and total headcount."""
    return combine_companies(company_partial(latest.withColumn(BUCKET, F.lit(0))))


def company_partial(latest: DataFrame) -> DataFrame:
    """Per bucket and trimmed company spelling: events and summed headcount."""
    trimmed = latest.select(BUCKET, trim_spaces("company").alias("company"), "total_laid_off")
    return trimmed.groupBy(BUCKET, "company").agg(
        F.count(F.lit(1)).alias("events"), F.sum("total_laid_off").alias("total_laid_off_sum")
    )


def combine_companies(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy(ci("company").alias("_k")).agg(
        F.min("company").alias("company"),
        F.sum("events").cast("long").alias("events"),
        F.sum("total_laid_off_sum").cast("long").alias("total_laid_off_sum"),
    )
    return merged.select("company", "events", "total_laid_off_sum")


def _stream_summary(spark: SparkSession, data_dir: str, name: str, partial, combine) -> DataFrame:
    root = fresh_location(spark, f"feed_{name}")
    tables = maintain_latest(spark, table_path(data_dir, "layoff_feed"), root, f"{root}/_checkpoint", {name: partial})
    return combine(current_partials(tables, name, partial))


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals by event month, maintained from the feed stream at the latest version of each event."""
    return _stream_summary(spark, data_dir, "monthly_totals", monthly_partial, combine_monthly)


STREAM_MONTHLY_TOTALS_SQL = (
    "SELECT strftime(\"date\", '%Y-%m') AS month, count(*) AS events, "
    f'CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum FROM ({_LATEST_VALID_SQL}) '
    'WHERE "date" IS NOT NULL GROUP BY 1'
)


def stream_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company totals maintained from the feed stream, each event counted once at its latest version."""
    return _stream_summary(spark, data_dir, "company_totals", company_partial, combine_companies)


STREAM_COMPANY_TOTALS_SQL = (
    "SELECT min(trim(company, ' ')) AS company, count(*) AS events, "
    f"CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum FROM ({_LATEST_VALID_SQL}) "
    "GROUP BY lower(strip_accents(trim(company, ' ')))"
)


# --- delivery quality -------------------------------------------------------


def late_arrivals_by_month(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per event month: deliveries, late deliveries (over ``late_days`` days after the event day) and the share."""
    return fd.late_arrivals(fd.valid_deliveries(deliveries(spark, data_dir, ["received_at", "date"])), late_days)


LATE_ARRIVALS_BY_MONTH_SQL = (
    "SELECT strftime(\"date\", '%Y-%m') AS month, count(*) AS deliveries, "
    "CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(CAST(\"date\" AS TIMESTAMP)) > "
    "30 * 86400 * 1000000::BIGINT) AS BIGINT) AS late_deliveries, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(CAST(\"date\" AS TIMESTAMP)) > "
    "30 * 86400 * 1000000::BIGINT) / count(*) AS late_share "
    f'FROM ({_VALID_SQL}) WHERE "date" IS NOT NULL GROUP BY 1'
)


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: how often it was delivered, first and last arrival and headcount, and whether it changed."""
    return fd.revision_history(deliveries(spark, data_dir, ["event_ref", "received_at", *EVENT_COLUMNS]))


FEED_REVISION_HISTORY_SQL = (
    "SELECT event_ref, count(*) AS deliveries, min(received_at) AS first_received, "
    "max(received_at) AS last_received, arg_min_null(total_laid_off, (received_at, feed_id)) AS first_total, "
    "arg_max_null(total_laid_off, (received_at, feed_id)) AS last_total, "
    f"count(DISTINCT ({_NINE})) > 1 AS changed FROM ({_DELIVERIES_SQL}) GROUP BY event_ref"
)


def feed_restatements_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month: events, revised events, first and latest reported totals, and the restatement."""
    columns = ["event_ref", "received_at", "date", "total_laid_off"]
    return fd.restatements(fd.valid_deliveries(deliveries(spark, data_dir, columns)))


FEED_RESTATEMENTS_BY_MONTH_SQL = (
    "SELECT strftime(d, '%Y-%m') AS month, count(*) AS events, "
    "CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS revised_events, "
    "CAST(sum(first_total) AS BIGINT) AS first_total_sum, CAST(sum(last_total) AS BIGINT) AS latest_total_sum, "
    "CAST(sum(last_total) - sum(first_total) AS BIGINT) AS restatement FROM ("
    "SELECT event_ref, count(*) AS n, arg_min_null(total_laid_off, (received_at, feed_id)) AS first_total, "
    "arg_max_null(total_laid_off, (received_at, feed_id)) AS last_total, "
    "arg_max_null(\"date\", (received_at, feed_id)) AS d "
    f"FROM ({_VALID_SQL}) GROUP BY event_ref) WHERE d IS NOT NULL GROUP BY 1"
)


def feed_repeats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: rows, distinct deliveries, repeats and distinct events."""
    return fd.repeats_by_source(read_feed(spark, data_dir))


FEED_REPEATS_BY_SOURCE_SQL = (
    "SELECT source, count(*) AS \"rows\", count(DISTINCT feed_id) AS deliveries, "
    "count(*) - count(DISTINCT feed_id) AS repeats, count(DISTINCT event_ref) AS events "
    "FROM layoff_feed GROUP BY source"
)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: deliveries and approximate median and 90th-percentile arrival lag in hours."""
    valid = fd.valid_deliveries(deliveries(spark, data_dir, ["source", "received_at", "date"]))
    return fd.arrival_lag_quantiles(valid)


# Exact quantiles (lower value at rank ceil(q * n)); the approximate job must
# return a lag whose rank lies within 1% of n of that rank.
ARRIVAL_LAG_EXACT_SQL = (
    "SELECT source, count(*) AS deliveries, quantile_disc(lag, 0.5) AS p50_lag_hours, "
    "quantile_disc(lag, 0.9) AS p90_lag_hours FROM (SELECT source, (epoch_us(received_at) - "
    f'epoch_us(CAST("date" AS TIMESTAMP))) / 3600000000.0 AS lag FROM ({_VALID_SQL}) WHERE "date" IS NOT NULL) '
    "GROUP BY source"
)


def nowcast_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known headcount per event month, and where it should end up once late and revised reports are in."""
    return fd.nowcast_months(read_feed(spark, data_dir))


NOWCAST_MONTHLY_TOTALS_SQL = (
    f"WITH valid AS (SELECT *, year(received_at) * 12 + month(received_at) - 1 AS arrived FROM ({_VALID_SQL})), "
    "horizon AS (SELECT max(year(received_at) * 12 + month(received_at) - 1) AS now FROM layoff_feed), "
    "ends AS (SELECT unnest(generate_series((SELECT min(arrived) FROM valid), now)) AS t, now FROM horizon), "
    "stood AS (SELECT t, now, event_ref, \"date\", total_laid_off FROM valid JOIN ends ON arrived <= t "
    "QUALIFY row_number() OVER (PARTITION BY t, event_ref ORDER BY received_at DESC, feed_id DESC) = 1), "
    "known AS (SELECT year(\"date\") * 12 + month(\"date\") - 1 AS m, t, now, coalesce(sum(total_laid_off), 0) AS total "
    'FROM stood WHERE "date" IS NOT NULL GROUP BY ALL), '
    "before AS (SELECT t - m AS a, sum(total) AS total FROM known WHERE t >= m AND t < now GROUP BY 1), "
    "after AS (SELECT t - m - 1 AS a, sum(total) AS total FROM known WHERE t > m GROUP BY 1), "
    "growth AS (SELECT b.a, CASE WHEN b.total = 0 THEN 1 ELSE coalesce(n.total, 0) / b.total END AS g FROM before b LEFT JOIN after n ON n.a = b.a) "
    "SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month, CAST(now - m AS INTEGER) AS age, CAST(total AS BIGINT) AS known_total, "
    "total * coalesce((SELECT product(g) FROM growth WHERE a >= now - m), 1) AS expected_total FROM known WHERE t = now AND m <= now"
)


def stream_shutdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per event, written as soon as a report says that the company laid off all its staff."""
    root = fresh_location(spark, "shutdown_alerts")
    return run_shutdown_alerts(spark, table_path(data_dir, "layoff_feed"), f"{root}/table", f"{root}/_checkpoint")
