"""Reports over a clean table, against answers worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from attrition.plans import reports

ROWS = [
    ("Chile", "Retail", date(2022, 1, 5), 10),
    ("chile", "Food", date(2022, 1, 20), 5),
    ("Chile", "Media", date(2022, 3, 1), None),
    ("Chile", "Food", date(2023, 1, 1), 7),
    ("Peru", "food", date(2022, 2, 2), 5),
    ("Peru", "Travel", date(2022, 2, 3), 3),
    ("Peru", "Travel", None, 100),
]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(ROWS, "country string, industry string, date date, total_laid_off int")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_running_total_of_a_country_spans_years_and_missing_totals(clean):
    assert sorted(rows(reports.country_month_running(clean)), key=str) == [
        ("Chile", "2022-01", 15, 15),
        ("Chile", "2022-03", None, 15),
        ("Chile", "2023-01", 7, 22),
        ("Peru", "2022-02", 8, 8),
    ]


def test_top_industries_keep_ties_and_leave_out_undated_rows(clean):
    top = reports.top_industries(clean, 2).select("industry", "years", "total_laid_off", "ranking")
    assert sorted(rows(top)) == [("Food", 2022, 10, 1), ("Food", 2023, 7, 1), ("Retail", 2022, 10, 1), ("Travel", 2022, 3, 2)]


def test_labelled_months_come_largest_first(clean):
    assert rows(reports.labelled_month_totals(clean)) == [
        ("2022-01", "January", "2022", "January of 2022", 15),
        ("2022-02", "February", "2022", "February of 2022", 8),
        ("2023-01", "January", "2023", "January of 2023", 7),
        ("2022-03", "March", "2022", "March of 2022", None),
    ]


def test_totals_by_period_pool_undated_rows(clean):
    assert rows(reports.year_totals(clean)) == [(None, 100), (2022, 23), (2023, 7)]
    assert rows(reports.month_totals(clean)) == [(None, 100), (1, 22), (2, 8), (3, None)]


def test_month_names_of_missing_dates_differ_by_lookup(clean):
    undated = clean.filter("date is null")
    assert rows(reports.month_names_by_case(undated)) == [(None, "---")]
    assert rows(reports.month_names_by_position(undated)) == [(None, None)]


def test_exploratory_script_starts_with_all_rows(spark, golden_dir):
    clean = reports.clean_layoffs_frame(spark, golden_dir)
    script = reports.exploratory_script(clean)
    assert next(iter(script)) == "all_rows"
    assert sorted(rows(script["all_rows"]), key=str) == sorted(rows(clean), key=str)


def test_a_company_has_one_name_in_all_years(spark):
    events = [("Zeta", date(2022, 1, 1), 5), ("zeta", date(2022, 2, 1), 1), ("ZETA", date(2023, 1, 1), 3), ("zéta", date(2024, 1, 1), None), ("Acme", date(2023, 5, 5), 9), (None, date(2023, 6, 6), 2)]
    clean = spark.createDataFrame(events, "company string, date date, total_laid_off int")
    assert rows(reports.company_years_by_name(clean)) == [(None, 2023, 2), ("Acme", 2023, 9), ("ZETA", 2022, 6), ("ZETA", 2023, 3), ("ZETA", 2024, None)]
    assert rows(reports.company_years_by_total(clean))[:2] == [("Acme", 2023, 9), ("ZETA", 2022, 6)]
    ranked = [("ZETA", 2022, 6, 1), ("Acme", 2023, 9, 1), ("ZETA", 2024, None, 1), ("ZETA", 2023, 3, 2), (None, 2023, 2, 3)]
    assert rows(reports.company_ranks(clean)) == ranked
    assert sorted(rows(reports.top_companies(clean, 2)), key=str) == sorted(ranked[:4], key=str)


def test_exploratory_script_totals_companies_once(spark, capsys):
    """Made-up events: the smallest spelling of a company has no date."""
    events = [("ZETA", None, 4), ("Zeta", date(2022, 1, 1), 5), ("zeta", date(2023, 1, 1), 3), ("Acme", date(2023, 5, 5), None), (None, date(2023, 6, 6), 2)]
    clean = spark.createDataFrame(events, "company string, date date, total_laid_off int").selectExpr(
        "company", "'Oslo' AS location", "'Food' AS industry", "total_laid_off", "'1' AS percentage_laid_off", "date", "'Seed' AS stage", "'Norway' AS country", "5 AS funds_raised_millions"
    )
    script = reports.exploratory_script(clean)
    alone = {
        "total_by_company": reports._text_total(clean, "company"),
        "total_by_company_year": reports.company_years_by_name(clean),
        "total_by_company_year_desc": reports.company_years_by_total(clean),
        "company_rank_by_year": reports.company_ranks(clean),
        "top5_companies_per_year": reports.top_companies(clean, 5),
    }
    for name, report in alone.items():
        assert script[name].dtypes == report.dtypes
        assert sorted(rows(script[name]), key=str) == sorted(rows(report), key=str), name
        script[name].explain()
        assert "company_years" in capsys.readouterr().out, name
