"""Jobs that follow up on clean events: waits between rounds, partial reports merged, missing events explained.

Beside each job is its reference SQL (DuckDB dialect over views named after the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import followups as fu
from attrition.operators.drilldown import rounds
from attrition.plans import drilldown_jobs as dj
from attrition.plans.clean import with_clean_sql
from attrition.plans.modeling import stored_clean
from attrition.session import materialize
from attrition.sources.tables import EVENT_COLUMNS


def _ci(c: str) -> str:
    return f"lower(strip_accents({c}))"


def time_to_next_round(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """Share of companies still without a further layoff round, by days since their first, second or later one."""
    return fu.waits_between_rounds(materialize(rounds(stored_clean(spark, data_dir), gap_days), "layoff_rounds"))


TIME_TO_NEXT_ROUND_SQL = (
    f"WITH rounds AS ({dj.COMPANY_LAYOFF_ROUNDS_SQL}), followed AS (SELECT *, lead(first_date) OVER (PARTITION BY company ORDER BY round_no) AS next_date, "
    "max(last_date) OVER () AS latest FROM rounds), waits AS (SELECT round_no, next_date IS NOT NULL AS ended, "
    "CAST(date_diff('day', last_date, coalesce(next_date, latest)) AS INTEGER) AS days FROM followed WHERE NOT full_layoff), "
    "ends AS (SELECT round_no, days, count(*) AS next_rounds FROM waits WHERE ended GROUP BY ALL), "
    "counted AS (SELECT e.round_no, e.days, count(*) AS at_risk, e.next_rounds FROM ends e JOIN waits w "
    "ON w.round_no = e.round_no AND w.days >= e.days GROUP BY ALL) "
    "SELECT *, product(1 - next_rounds / at_risk) OVER (PARTITION BY round_no ORDER BY days) AS share_waiting FROM counted"
)


def merge_event_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with partial reports of one layoff merged into one row, and contradicting reports flagged."""
    return fu.merge_reports(stored_clean(spark, data_dir))


_NAMES = [f'"{c}"' for c in EVENT_COLUMNS]
_GROUP = f'PARTITION BY {_ci("company")}, {_ci("location")}, "date"'
_SHARE = f"coalesce(CAST(try_cast(percentage_laid_off AS DOUBLE) + 0 AS VARCHAR), {_ci('percentage_laid_off')})"
_JUDGED = (
    'SELECT *, company IS NOT NULL AND "date" IS NOT NULL AS known, coalesce(min(total_laid_off) OVER g <> max(total_laid_off) OVER g, false) '
    f"OR coalesce(min({_SHARE}) OVER g <> max({_SHARE}) OVER g, false) AS differs FROM clean WINDOW g AS ({_GROUP})"
)
MERGE_EVENT_REPORTS_SQL = with_clean_sql(
    f"SELECT {', '.join(f'min({c}) AS {c}' for c in _NAMES)}, count(*) AS reports, false AS conflict FROM ({_JUDGED}) "
    f'WHERE known AND NOT differs GROUP BY {_ci("company")}, {_ci("location")}, "date" '
    f"UNION ALL SELECT {', '.join(_NAMES)}, 1, known FROM ({_JUDGED}) WHERE differs OR NOT known"
)


def explain_missing_events(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Feed events without a twin in the snapshot, each beside the snapshot's nearest event of the company that the feed lacks."""
    unmatched = materialize(dj.clean_feed_reconciliation(spark, data_dir).select("missing_from", "event_ref", "company", "location", "date"), "unmatched_events")
    missing = unmatched.filter("missing_from = 'snapshot'").drop("missing_from")
    return fu.nearest_events(missing, unmatched.filter("missing_from = 'feed'"), max_days)


_APART = "abs(date_diff('day', a.\"date\", b.\"date\"))"
EXPLAIN_MISSING_EVENTS_SQL = (
    f"WITH unmatched AS (SELECT *, row_number() OVER () AS no FROM ({dj.CLEAN_FEED_RECONCILIATION_SQL})) "
    'SELECT a.event_ref, a.company, a.location, a."date", b."date" AS matched_date, b.location AS matched_location, '
    f"CAST({_APART} AS INTEGER) AS days_apart FROM unmatched a LEFT JOIN unmatched b ON b.missing_from = 'feed' "
    f"AND {_ci('a.company')} = {_ci('b.company')} AND {_APART} <= 7 WHERE a.missing_from = 'snapshot' QUALIFY row_number() OVER "
    f'(PARTITION BY a.no ORDER BY {_APART}, {_ci("a.location")} IS DISTINCT FROM {_ci("b.location")}, b."date", b.location NULLS FIRST) = 1'
)
