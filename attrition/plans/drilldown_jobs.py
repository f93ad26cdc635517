"""Jobs for closer looks at the clean table, the raw table, and the feed beside the snapshot.

Each job stores the clean table once and reads it as often as it needs.  Beside each job is its
reference SQL (DuckDB dialect over views named after the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import drilldown as dd
from attrition.plans.clean import CLEAN_LAYOFFS_SQL, with_clean_sql
from attrition.plans.feed_jobs import INCREMENTAL_CLEAN_FEED_SQL, incremental_clean_feed
from attrition.plans.modeling import stored_clean
from attrition.sources.tables import EVENT_COLUMNS, read_layoffs


def _ci(c: str) -> str:
    return f"lower(strip_accents({c}))"


def _label(c: str) -> str:
    return f"min({c}) OVER (PARTITION BY {_ci(c)})"


def country_industry_year_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, companies and people laid off for every combination of country, industry and year, with all subtotals."""
    return dd.subtotals(stored_clean(spark, data_dir), ["country", "industry"])


COUNTRY_INDUSTRY_YEAR_SUBTOTALS_SQL = with_clean_sql(
    "SELECT concat_ws(',', CASE WHEN grouping(ck) = 0 THEN 'country' END, CASE WHEN grouping(ik) = 0 THEN 'industry' END, "
    "CASE WHEN grouping(y) = 0 THEN 'year' END) AS level, CASE WHEN grouping(ck) = 0 THEN min(cl) END AS country, "
    'CASE WHEN grouping(ik) = 0 THEN min(il) END AS industry, CAST(y AS INTEGER) AS "year", count(*) AS events, '
    "count(DISTINCT comp) AS companies, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum FROM ("
    f"SELECT {_ci('country')} AS ck, {_label('country')} AS cl, {_ci('industry')} AS ik, {_label('industry')} AS il, "
    f'year("date") AS y, {_ci("company")} AS comp, total_laid_off FROM clean) GROUP BY CUBE (ck, ik, y)'
)


def company_layoff_rounds(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """Each company's layoff events in rounds that lie more than ``gap_days`` days apart."""
    return dd.rounds(stored_clean(spark, data_dir), gap_days)


COMPANY_LAYOFF_ROUNDS_SQL = with_clean_sql(
    f'SELECT min(label) AS company, round_no, min("date") AS first_date, max("date") AS last_date, count(*) AS events, '
    "CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum, CAST(date_diff('day', lag(max(\"date\")) OVER "
    '(PARTITION BY k ORDER BY round_no), min("date")) AS INTEGER) AS days_since_previous, '
    "coalesce(bool_or(try_cast(percentage_laid_off AS DOUBLE) = 1), false) AS full_layoff FROM ("
    "SELECT *, CAST(sum(begins) OVER (PARTITION BY k ORDER BY \"date\") AS INTEGER) AS round_no FROM ("
    f'SELECT *, {_ci("company")} AS k, {_label("company")} AS label, CASE WHEN row_number() OVER w = 1 OR '
    f"date_diff('day', lag(\"date\") OVER w, \"date\") > 30 THEN 1 ELSE 0 END AS begins FROM clean "
    f'WHERE company IS NOT NULL AND "date" IS NOT NULL WINDOW w AS (PARTITION BY {_ci("company")} ORDER BY "date"))) GROUP BY k, round_no'
)


def industry_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each industry month by month without gaps, beside the same month a year earlier and a three-month mean."""
    return dd.month_trend(stored_clean(spark, data_dir), "industry")


INDUSTRY_MONTH_TREND_SQL = with_clean_sql(
    "SELECT industry, strftime(m, '%Y-%m') AS month, events, total AS total_laid_off_sum, lag(total, 12) OVER w AS year_earlier, "
    "CASE WHEN row_number() OVER w > 2 THEN avg(total) OVER (PARTITION BY k ORDER BY m ROWS 2 PRECEDING) END AS three_month_mean "
    "FROM (SELECT g.k, g.industry, s.m, count(d.m) AS events, CAST(coalesce(sum(d.total_laid_off), 0) AS BIGINT) AS total FROM "
    f'(SELECT {_ci("industry")} AS k, min(industry) AS industry FROM clean WHERE "date" IS NOT NULL GROUP BY 1) g CROSS JOIN '
    "(SELECT unnest(generate_series(min(date_trunc('month', \"date\")), max(date_trunc('month', \"date\")), INTERVAL 1 MONTH)) AS m FROM clean) s "
    f"LEFT JOIN (SELECT {_ci('industry')} AS k, date_trunc('month', \"date\") AS m, total_laid_off FROM clean) d "
    "ON g.k IS NOT DISTINCT FROM d.k AND s.m = d.m GROUP BY ALL) WINDOW w AS (PARTITION BY k ORDER BY m)"
)


def clean_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events that only the feed or only the layoffs snapshot has, by company, location and date."""
    feed = incremental_clean_feed(spark, data_dir)
    snapshot = stored_clean(spark, data_dir).withColumn("event_ref", F.lit(None).cast("string"))
    parts = [
        dd.missing_from_other(own, other, ["company", "location"], ["date"]).select(F.lit(side).alias("missing_from"), "event_ref", *EVENT_COLUMNS)
        for own, other, side in ((feed, snapshot, "snapshot"), (snapshot, feed, "feed"))
    ]
    return parts[0].unionByName(parts[1])


_NINE = ", ".join(f'"{c}"' if c == "date" else c for c in EVENT_COLUMNS)
_SAME = f'{_ci("a.company")} IS NOT DISTINCT FROM {_ci("b.company")} AND {_ci("a.location")} IS NOT DISTINCT FROM {_ci("b.location")} AND a."date" IS NOT DISTINCT FROM b."date"'
CLEAN_FEED_RECONCILIATION_SQL = (
    f"WITH feed AS ({INCREMENTAL_CLEAN_FEED_SQL}), snap AS ({CLEAN_LAYOFFS_SQL}) "
    f"SELECT 'snapshot' AS missing_from, event_ref, {_NINE} FROM feed a ANTI JOIN snap b ON {_SAME} "
    f"UNION ALL SELECT 'feed', NULL, {_NINE} FROM snap a ANTI JOIN feed b ON {_SAME}"
)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the commonest value of each column of the raw layoffs table."""
    return dd.column_profile(read_layoffs(spark, data_dir))


def _profile_sql(no: int, name: str) -> str:
    c, text = f'"{name}"', name not in ("total_laid_off", "funds_raised_millions")
    fold = _ci(f"trim({c}, ' ')") if text else c
    top = f"FROM layoffs WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, CAST({c} AS VARCHAR) LIMIT 1"
    blanks = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if text else "0::BIGINT"
    return (
        f"SELECT {no} AS column_no, '{name}' AS column_name, count(*) AS \"rows\", count(*) - count({c}) AS nulls, {blanks} AS blanks, "
        f"count(DISTINCT {c}) AS distinct_values, count(DISTINCT {fold}) AS distinct_folded, (SELECT CAST({c} AS VARCHAR) {top}) AS top_value, "
        f"coalesce((SELECT count(*) {top}), 0) AS top_count FROM layoffs"
    )


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(i, c) for i, c in enumerate(EVENT_COLUMNS, 1))
