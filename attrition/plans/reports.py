"""Exploratory reports over the clean layoffs table.

Each report is a function of the clean DataFrame; each job of the same name
reads the raw table from a folder, cleans it and runs the report.  Grouped
totals compare text ignoring case and accents and label a group with its
smallest spelling; sums skip NULLs and are NULL for an all-NULL group; ordered
reports put NULL totals last and break ties by the key so output repeats.

Beside each job is its reference SQL (DuckDB dialect over a view named
``layoffs``), which the test suite runs to check the Spark result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.dates import (
    month_label,
    month_name_by_case,
    month_name_by_position,
    month_number,
    year_month,
    year_text,
)
from attrition.functions.text import ci
from attrition.operators.aggregates import TOTAL, largest_first, max_number_and_text, total_by, value_range, yearly_totals
from attrition.operators.filters import filter_any_of, filter_numeric
from attrition.operators.approx import approx_distinct_by, approx_quantiles_by, top_totals
from attrition.operators.ranking import dense_rank_within, running_total, top_dense_within
from attrition.plans.clean import clean_table_stored, with_clean_sql
from attrition.session import materialize
from attrition.sources.tables import read_layoffs

M = "total_laid_off"
PCT = "percentage_laid_off"
FUNDS = "funds_raised_millions"


def clean_layoffs_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, from the raw layoffs table in ``data_dir``."""
    return clean_table_stored(read_layoffs(spark, data_dir))


def _ci_sql(c: str) -> str:
    return f"lower(strip_accents({c}))"


# --- global summaries -------------------------------------------------------


def largest_measures(clean: DataFrame) -> DataFrame:
    return max_number_and_text(clean, M, PCT, "max_total_laid_off", "max_percentage_laid_off")


def max_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest headcount and largest percentage text among clean events."""
    return largest_measures(clean_layoffs_frame(spark, data_dir))


MAX_MEASURES_SQL = with_clean_sql(
    "SELECT (SELECT max(total_laid_off) FROM clean) AS max_total_laid_off, "
    "(SELECT min(percentage_laid_off) FROM clean WHERE lower(strip_accents(percentage_laid_off)) = "
    "(SELECT max(lower(strip_accents(percentage_laid_off))) FROM clean)) AS max_percentage_laid_off"
)


def event_dates(clean: DataFrame) -> DataFrame:
    return value_range(clean, "date", "min_date", "max_date")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest event date among clean events."""
    return event_dates(clean_layoffs_frame(spark, data_dir))


DATE_RANGE_SQL = with_clean_sql('SELECT min("date") AS min_date, max("date") AS max_date FROM clean')


# --- filters and sorts ------------------------------------------------------


def all_staff_events(clean: DataFrame) -> DataFrame:
    """Events whose percentage text reads as the number 1."""
    return filter_numeric(clean, PCT, 1)


def full_layoff_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events where a company laid off all its staff."""
    return all_staff_events(clean_layoffs_frame(spark, data_dir))


_FULL_WHERE = "WHERE try_cast(percentage_laid_off AS DOUBLE) = 1"
FULL_LAYOFF_EVENTS_SQL = with_clean_sql(f"SELECT * FROM clean {_FULL_WHERE}")


def by_funds(df: DataFrame) -> DataFrame:
    """Best funded first, NULL funds last; the other columns break ties."""
    rest = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c != FUNDS]
    return df.orderBy(F.col(FUNDS).desc_nulls_last(), *rest)


def full_layoffs_by_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events where all staff left, best funded first."""
    return by_funds(all_staff_events(clean_layoffs_frame(spark, data_dir)))


FULL_LAYOFFS_BY_FUNDS_SQL = with_clean_sql(
    f"SELECT * FROM clean {_FULL_WHERE} ORDER BY funds_raised_millions DESC NULLS LAST"
)


def sort_by_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean event, best funded first."""
    return by_funds(clean_layoffs_frame(spark, data_dir))


SORT_BY_FUNDS_SQL = with_clean_sql("SELECT * FROM clean ORDER BY funds_raised_millions DESC NULLS LAST")


def spot_check_groups(clean: DataFrame) -> DataFrame:
    """(all staff, Brazil, 4 people) or (Germany, 100 people), as the script's filter binds.

    The percentage test belongs to the Brazil branch only, so German events
    of 100 people match whatever their percentage.
    """
    return filter_any_of(clean, [{PCT: 1, "country": "Brazil", M: 4}, {"country": "Germany", M: 100}])


def brazil_germany_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brazilian full shutdowns of four people, and German events of one hundred people."""
    return spot_check_groups(clean_layoffs_frame(spark, data_dir))


BRAZIL_GERMANY_FILTER_SQL = with_clean_sql(
    "SELECT * FROM clean WHERE (try_cast(percentage_laid_off AS DOUBLE) = 1 AND "
    "lower(strip_accents(country)) = 'brazil' AND total_laid_off = 4) OR "
    "(lower(strip_accents(country)) = 'germany' AND total_laid_off = 100)"
)


# --- grouped totals ---------------------------------------------------------


def _total_sql(label: str, key: str, order: str = "ORDER BY total_laid_off_sum DESC NULLS LAST") -> str:
    return with_clean_sql(
        f"SELECT {label}, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum FROM clean "
        f"GROUP BY {key} {order}"
    )


def _text_total(clean: DataFrame, name: str, measure: str = M) -> DataFrame:
    return largest_first(total_by(clean, [(name, name)], measure=measure), TOTAL, ci(name).asc_nulls_first(), name)


def total_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per company, largest first."""
    return _text_total(clean_layoffs_frame(spark, data_dir), "company")


TOTAL_BY_COMPANY_SQL = _total_sql("min(company) AS company", _ci_sql("company"))


def total_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per industry, largest first."""
    return _text_total(clean_layoffs_frame(spark, data_dir), "industry")


TOTAL_BY_INDUSTRY_SQL = _total_sql("min(industry) AS industry", _ci_sql("industry"))


def total_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per country, largest first."""
    return _text_total(clean_layoffs_frame(spark, data_dir), "country")


TOTAL_BY_COUNTRY_SQL = _total_sql("min(country) AS country", _ci_sql("country"))


def total_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per funding stage, largest first."""
    return _text_total(clean_layoffs_frame(spark, data_dir), "stage")


TOTAL_BY_STAGE_SQL = _total_sql("min(stage) AS stage", _ci_sql("stage"))


def total_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per location (city or metro area), largest first."""
    return _text_total(clean_layoffs_frame(spark, data_dir), "location")


TOTAL_BY_LOCATION_SQL = _total_sql("min(location) AS location", _ci_sql("location"))


def _period_total(clean: DataFrame, name: str, period: Column) -> DataFrame:
    return largest_first(total_by(clean, [(name, period)]), TOTAL, name)


def day_totals(clean: DataFrame) -> DataFrame:
    return _period_total(clean, "date", F.col("date"))


def total_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per event day, largest first."""
    return day_totals(clean_layoffs_frame(spark, data_dir))


TOTAL_BY_DATE_SQL = _total_sql('"date"', '"date"')


def year_totals(clean: DataFrame) -> DataFrame:
    return _period_total(clean, "year", F.year("date"))


def total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per calendar year, largest first."""
    return year_totals(clean_layoffs_frame(spark, data_dir))


TOTAL_BY_YEAR_SQL = _total_sql('CAST(year("date") AS INTEGER) AS "year"', 'year("date")')


def month_totals(clean: DataFrame) -> DataFrame:
    return _period_total(clean, "month", F.month("date"))


def total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per month of the year (1..12), all years pooled, largest first."""
    return month_totals(clean_layoffs_frame(spark, data_dir))


TOTAL_BY_MONTH_SQL = _total_sql('CAST(month("date") AS INTEGER) AS "month"', 'month("date")')


def month_of_year_totals(clean: DataFrame) -> DataFrame:
    keys = [("month_number", month_number("date")), ("month_name", month_name_by_position(month_number("date")))]
    return largest_first(total_by(clean, keys, text_keys=[]), TOTAL, "month_number")


def total_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per month of the year, with month number text and name."""
    return month_of_year_totals(clean_layoffs_frame(spark, data_dir))


TOTAL_BY_MONTH_NAME_SQL = with_clean_sql(
    "SELECT strftime(\"date\", '%m') AS month_number, monthname(\"date\") AS month_name, "
    "CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum FROM clean GROUP BY 1, 2 "
    "ORDER BY total_laid_off_sum DESC NULLS LAST"
)


def calendar_month_totals(clean: DataFrame) -> DataFrame:
    d = F.col("date")
    keys = [
        ("month_number", year_month(d)),
        ("month_name", month_name_by_position(month_number(d))),
        ("year", year_text(d)),
    ]
    return largest_first(total_by(clean, keys, text_keys=[]), TOTAL, "month_number")


def total_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per calendar month, with 'yyyy-MM', month name and year text."""
    return calendar_month_totals(clean_layoffs_frame(spark, data_dir))


TOTAL_BY_YEAR_MONTH_SQL = with_clean_sql(
    "SELECT strftime(\"date\", '%Y-%m') AS month_number, monthname(\"date\") AS month_name, "
    "strftime(\"date\", '%Y') AS \"year\", CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum "
    "FROM clean GROUP BY 1, 2, 3 ORDER BY total_laid_off_sum DESC NULLS LAST"
)


def labelled_month_totals(clean: DataFrame) -> DataFrame:
    """Calendar-month totals of dated rows with a label such as 'March of 2022'."""
    d = F.col("date")
    dated = clean.filter(d.isNotNull())
    keys = [
        ("month_year_number", year_month(d)),
        ("month_name", month_name_by_position(month_number(d))),
        ("year", year_text(d)),
    ]
    totals = total_by(dated, keys, text_keys=[])
    labelled = totals.select(
        "month_year_number",
        "month_name",
        "year",
        F.concat(F.col("month_name"), F.lit(" of "), F.col("year")).alias("month_year_name"),
        TOTAL,
    )
    return largest_first(labelled, TOTAL, "month_year_number")


def total_by_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per calendar month with a readable label, undated rows excluded."""
    return labelled_month_totals(clean_layoffs_frame(spark, data_dir))


TOTAL_BY_MONTH_LABEL_SQL = with_clean_sql(
    "SELECT strftime(\"date\", '%Y-%m') AS month_year_number, monthname(\"date\") AS month_name, "
    "strftime(\"date\", '%Y') AS \"year\", monthname(\"date\") || ' of ' || strftime(\"date\", '%Y') "
    "AS month_year_name, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum FROM clean "
    "WHERE \"date\" IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY total_laid_off_sum DESC NULLS LAST"
)


def company_year_totals(clean: DataFrame, total: str = TOTAL, year: str = "year") -> DataFrame:
    """Total per company group and calendar year (NULL year for undated rows)."""
    return total_by(clean, [("company", "company"), (year, F.year("date"))], text_keys=["company"], out=total)


def _by_name(totals: DataFrame) -> DataFrame:
    return totals.orderBy(ci("company").asc_nulls_first(), F.col("company").asc_nulls_first(), "year")


def company_years_by_name(clean: DataFrame) -> DataFrame:
    return _by_name(company_year_totals(clean))


def total_by_company_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and year, listed by company (ignoring case and accents, NULL first)."""
    return company_years_by_name(clean_layoffs_frame(spark, data_dir))


# The label of a group that is split by year or month: its smallest spelling over all of them.
def _label_sql(c: str) -> str:
    return f"min(min({c})) OVER (PARTITION BY {_ci_sql(c)}) AS {c}"


TOTAL_BY_COMPANY_YEAR_SQL = with_clean_sql(
    f'SELECT {_label_sql("company")}, CAST(year("date") AS INTEGER) AS "year", '
    "CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off_sum FROM clean "
    'GROUP BY lower(strip_accents(company)), year("date") ORDER BY lower(strip_accents(company)) NULLS FIRST'
)


def _by_total(totals: DataFrame) -> DataFrame:
    return largest_first(totals, "total", ci("company").asc_nulls_first(), "company", "year")


def company_years_by_total(clean: DataFrame) -> DataFrame:
    return _by_total(company_year_totals(clean, total="total"))


def total_by_company_year_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-year totals, largest single company-years first."""
    return company_years_by_total(clean_layoffs_frame(spark, data_dir))


TOTAL_BY_COMPANY_YEAR_DESC_SQL = with_clean_sql(
    f'SELECT {_label_sql("company")}, CAST(year("date") AS INTEGER) AS "year", '
    "CAST(sum(total_laid_off) AS BIGINT) AS total FROM clean "
    'GROUP BY lower(strip_accents(company)), year("date") ORDER BY total DESC NULLS LAST'
)


# --- running totals ---------------------------------------------------------


def monthly_totals_running(clean: DataFrame) -> DataFrame:
    """Per calendar month: total and cumulative total over all earlier months."""
    dated = clean.filter(F.col("date").isNotNull())
    months = total_by(dated, [("MONTH", year_month("date"))], text_keys=[], out="total_off")
    # One row per calendar month, so a single ordered partition stays small.
    return running_total(months, "MONTH", "total_off", "rolling_total").orderBy("MONTH")


def monthly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals and their cumulative sum, never resetting at a new year."""
    return monthly_totals_running(clean_layoffs_frame(spark, data_dir))


MONTHLY_RUNNING_TOTAL_SQL = with_clean_sql(
    'SELECT "MONTH", total_off, CAST(sum(total_off) OVER (ORDER BY "MONTH" ROWS BETWEEN UNBOUNDED PRECEDING '
    'AND CURRENT ROW) AS BIGINT) AS rolling_total FROM (SELECT strftime("date", \'%Y-%m\') AS "MONTH", '
    'CAST(sum(total_laid_off) AS BIGINT) AS total_off FROM clean WHERE "date" IS NOT NULL GROUP BY 1) '
    'ORDER BY "MONTH"'
)


def country_month_running(clean: DataFrame) -> DataFrame:
    """Per country group and month: total and cumulative total within the country."""
    dated = clean.filter(F.col("date").isNotNull())
    months = total_by(
        dated, [("country", "country"), ("MONTH", year_month("date"))], text_keys=["country"], out="total_off"
    )
    out = running_total(months, "MONTH", "total_off", "rolling_total", partition=[ci("country")])
    return out.select("country", "MONTH", "total_off", "rolling_total")


def country_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per country with a cumulative sum running separately per country."""
    return country_month_running(clean_layoffs_frame(spark, data_dir))


COUNTRY_RUNNING_TOTAL_SQL = with_clean_sql(
    'SELECT country, "MONTH", total_off, CAST(sum(total_off) OVER (PARTITION BY k ORDER BY "MONTH" ROWS '
    f"BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_total FROM (SELECT {_label_sql('country')}, "
    "lower(strip_accents(country)) AS k, strftime(\"date\", '%Y-%m') AS \"MONTH\", "
    'CAST(sum(total_laid_off) AS BIGINT) AS total_off FROM clean WHERE "date" IS NOT NULL GROUP BY 2, 3)'
)


# --- rankings ---------------------------------------------------------------


def _yearly(clean: DataFrame, label: str) -> DataFrame:
    dated = clean.filter(F.col("date").isNotNull())
    return total_by(
        dated, [(label, label), ("years", F.year("date"))], text_keys=[label], out="total_laid_off"
    )


def _ranked(yearly: DataFrame) -> DataFrame:
    ranked = dense_rank_within(yearly, ["years"], "total_laid_off")
    return ranked.orderBy("ranking", "years", ci("company").asc_nulls_first(), "company")


def company_ranks(clean: DataFrame) -> DataFrame:
    return _ranked(_yearly(clean, "company"))


def company_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies ranked within each year by people laid off, ties sharing a rank."""
    return company_ranks(clean_layoffs_frame(spark, data_dir))


def _rank_sql(label: str, limit: str = "") -> str:
    return with_clean_sql(
        f"SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY years ORDER BY total_laid_off DESC "
        f"NULLS LAST) AS INTEGER) AS ranking FROM (SELECT {_label_sql(label)}, CAST(year(\"date\") AS "
        f"INTEGER) AS years, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off FROM clean WHERE "
        f'"date" IS NOT NULL GROUP BY lower(strip_accents({label})), year("date"))) {limit} ORDER BY ranking'
    )


COMPANY_RANK_BY_YEAR_SQL = _rank_sql("company")


def _top(yearly: DataFrame, n: int) -> DataFrame:
    return top_dense_within(yearly, ["years"], "total_laid_off", n)


def top_companies(clean: DataFrame, n: int = 5) -> DataFrame:
    return _top(_yearly(clean, "company"), n)


def top5_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the companies with the five largest totals, all ties kept."""
    return top_companies(clean_layoffs_frame(spark, data_dir), 5)


TOP5_COMPANIES_PER_YEAR_SQL = _rank_sql("company", "WHERE ranking <= 5")


def top_industries(clean: DataFrame, n: int = 5) -> DataFrame:
    return _top(_yearly(clean, "industry"), n)


def top_industries_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the industries with the five largest totals, ties kept."""
    return top_industries(clean_layoffs_frame(spark, data_dir), 5)


TOP_INDUSTRIES_PER_YEAR_SQL = _rank_sql("industry", "WHERE ranking <= 5")


# --- calendar labels --------------------------------------------------------


def years_and_months(clean: DataFrame) -> DataFrame:
    return clean.select("date", F.year("date").alias("year"), F.month("date").alias("month"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year and month number of each clean event date."""
    return years_and_months(clean_layoffs_frame(spark, data_dir))


CALENDAR_PARTS_SQL = with_clean_sql(
    'SELECT "date", CAST(year("date") AS INTEGER) AS "year", CAST(month("date") AS INTEGER) AS "month" FROM clean'
)


def calendar_texts(clean: DataFrame) -> DataFrame:
    d = F.col("date")
    return clean.select(
        d, month_number(d).alias("month_number"), year_month(d).alias("year_month"), year_text(d).alias("year_text")
    )


def date_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text calendar keys of each clean date: 'MM', 'yyyy-MM' and 'yyyy'."""
    return calendar_texts(clean_layoffs_frame(spark, data_dir))


DATE_SUBSTRINGS_SQL = with_clean_sql(
    "SELECT \"date\", strftime(\"date\", '%m') AS month_number, strftime(\"date\", '%Y-%m') AS year_month, "
    "strftime(\"date\", '%Y') AS year_text FROM clean"
)


def month_names_by_case(clean: DataFrame) -> DataFrame:
    num = month_number("date")
    return clean.select(num.alias("month_number"), month_name_by_case(num).alias("month_name"))


def month_name_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month name by a CASE lookup; a missing date gives the placeholder '---'."""
    return month_names_by_case(clean_layoffs_frame(spark, data_dir))


MONTH_NAME_CASE_SQL = with_clean_sql(
    "SELECT strftime(\"date\", '%m') AS month_number, coalesce(monthname(\"date\"), '---') AS month_name FROM clean"
)


def month_names_by_position(clean: DataFrame) -> DataFrame:
    num = month_number("date")
    return clean.select(num.alias("month_number"), month_name_by_position(num).alias("month_name"))


def month_name_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month name by position in the list of twelve names; a missing date gives NULL."""
    return month_names_by_position(clean_layoffs_frame(spark, data_dir))


MONTH_NAME_ELT_SQL = with_clean_sql(
    "SELECT strftime(\"date\", '%m') AS month_number, monthname(\"date\") AS month_name FROM clean"
)


def month_labels(clean: DataFrame) -> DataFrame:
    return clean.select("date", month_label("date").alias("month_year_name"))


def month_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label such as 'March of 2022' for each clean event."""
    return month_labels(clean_layoffs_frame(spark, data_dir))


MONTH_YEAR_LABEL_SQL = with_clean_sql(
    "SELECT \"date\", monthname(\"date\") || ' of ' || strftime(\"date\", '%Y') AS month_year_name FROM clean"
)


def month_name_disagreements(clean: DataFrame) -> DataFrame:
    num = month_number("date")
    both = clean.filter(F.col("date").isNotNull()).select(
        "date", month_name_by_case(num).alias("case_name"), month_name_by_position(num).alias("elt_name")
    )
    return both.filter(~F.col("case_name").eqNullSafe(F.col("elt_name")))


def month_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated clean rows where the two month-name lookups disagree (none when both are right)."""
    return month_name_disagreements(clean_layoffs_frame(spark, data_dir))


MONTH_NAME_CHECK_SQL = with_clean_sql(
    "SELECT \"date\", monthname(\"date\") AS case_name, monthname(\"date\") AS elt_name FROM clean "
    "WHERE \"date\" IS NOT NULL AND false"
)


# --- approximate summaries --------------------------------------------------


def approx_distinct_companies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: exact rows and a sketch estimate of distinct companies (within a few percent)."""
    clean = clean_layoffs_frame(spark, data_dir)
    return approx_distinct_by(clean, "country", "company", "approx_companies")


# Exact counts the estimate is held against.
DISTINCT_COMPANIES_BY_COUNTRY_EXACT_SQL = with_clean_sql(
    "SELECT min(country) AS country, count(*) AS \"rows\", "
    "count(DISTINCT lower(strip_accents(company))) AS companies FROM clean "
    "GROUP BY lower(strip_accents(country))"
)


def approx_layoff_quantiles_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry: events with a headcount, and approximate median and 90th-percentile headcount."""
    clean = clean_layoffs_frame(spark, data_dir)
    return approx_quantiles_by(clean, "industry", M, {"p50": 0.5, "p90": 0.9}, "events")


# Per industry group, every non-NULL headcount (to check returned ranks against).
LAYOFF_VALUES_BY_INDUSTRY_SQL = with_clean_sql(
    "SELECT lower(strip_accents(industry)) AS k, min(industry) OVER (PARTITION BY lower(strip_accents(industry))) "
    "AS industry, total_laid_off FROM clean"
)


def approx_top_companies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` companies with the largest layoff totals, from one aggregation and a bounded top-k."""
    return top_totals(clean_layoffs_frame(spark, data_dir), "company", M, k, "approx_total")


COMPANY_TOTALS_SQL = with_clean_sql(
    "SELECT min(company) AS company, CAST(sum(total_laid_off) AS BIGINT) AS total FROM clean "
    "WHERE company IS NOT NULL GROUP BY lower(strip_accents(company))"
)


# --- the whole exploratory script -------------------------------------------


def exploratory_script(clean: DataFrame) -> dict[str, DataFrame]:
    """Every query of the exploratory script, in script order, over one clean table.

    Five of them total companies; they share the totals per company and year, which are stored once.
    """
    totals = materialize(yearly_totals(clean, "company"), "company_years")
    years = totals.select("company", "year", TOTAL)
    dated = totals.filter("year IS NOT NULL").select(F.col("dated_name").alias("company"), F.col("year").alias("years"), F.col(TOTAL).alias(M))
    return {
        "all_rows": clean,
        "max_measures": largest_measures(clean),
        "brazil_germany_filter": spot_check_groups(clean),
        "full_layoffs_by_funds": by_funds(all_staff_events(clean)),
        "total_by_company": _text_total(years, "company", TOTAL),
        "date_range": event_dates(clean),
        "total_by_industry": _text_total(clean, "industry"),
        "total_by_country": _text_total(clean, "country"),
        "total_by_date": day_totals(clean),
        "total_by_year": year_totals(clean),
        "total_by_month": month_totals(clean),
        "sort_by_funds": by_funds(clean),
        "month_substring": calendar_texts(clean).select(F.col("month_number").alias("month")),
        "month_name_case": month_names_by_case(clean),
        "month_name_elt": month_names_by_position(clean),
        "total_by_month_name": month_of_year_totals(clean),
        "total_by_year_month": calendar_month_totals(clean),
        "total_by_month_label": labelled_month_totals(clean),
        "monthly_running_total": monthly_totals_running(clean),
        "total_by_company_year": _by_name(years),
        "total_by_company_year_desc": _by_total(years.withColumnRenamed(TOTAL, "total")),
        "company_rank_by_year": _ranked(dated),
        "top5_companies_per_year": _top(dated, 5),
    }


def exploratory_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the layoffs table once, store it, and run the whole exploratory script over the stored table.

    Output: one row per result row of every report, as (report, row), the row
    being its columns as JSON.  Storing the clean table first means the
    deduplication and the peer fill run once, not once per report.
    """
    clean = materialize(clean_layoffs_frame(spark, data_dir), "layoffs_clean")
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"))
        for name, df in exploratory_script(clean).items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
