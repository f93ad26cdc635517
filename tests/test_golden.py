"""Golden tests on the fourteen-row fixture, with answers derived by hand from the cleaning rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from attrition.operators import cleaning as C
from attrition.plans import cleaning_jobs as cj
from attrition.plans import reports as rp
from attrition.plans.clean import clean_table
from layoff_rows import layoffs_dir, layoffs_frame, tuples

D = dt.date

CLEAN_ROWS = [
    ("ACME", "Austin", "Retail", 100, "0.1", D(2022, 1, 5), "Seed", "United States", 50),
    ("Acme", "Austin", "Retail", 100, "0.1", D(2022, 1, 5), "Seed", "United States", 50),
    ("Acme", "Austin", "Retail", 50, None, D(2022, 3, 7), "Seed", "United States", 50),
    ("Coinly", "Berlin", "Crypto", 100, "0.5", D(2022, 3, 20), "Series B", "Germany", None),
    ("Café", "Recife", "Food", 4, "1", D(2022, 3, 1), "Seed", "Brazil", 2),
    ("Cafe", "Recife", "Food", 4, "0.2", D(2023, 1, 9), "Seed", "Brazil", 2),
    ("Oyster", "Leeds", "HR", 30, "1.0", D(2023, 2, 2), "Series A", "U.K.", 9),
    ("Bally Labs", "Reno", "Travel", None, "0.15", D(2023, 4, 1), "Post-IPO", "United States", 900),
    ("Ballyhoo", "Reno", "Travel", 30, None, D(2023, 2, 3), "Seed", "United States", None),
    ("Solo", "Oslo", None, 7, None, None, None, "Norway", None),
]


def key(rows):
    return sorted(rows, key=repr)


def test_find_duplicates_lists_surplus_copies(spark, golden_dir):
    got = sorted((r.company, r.row_num) for r in cj.find_duplicates(spark, golden_dir).collect())
    assert got == [("Acme", 2), ("Acme", 3), ("Coinly", 2)]


def test_dedupe_keeps_smallest_spelling(spark, golden_dir):
    companies = sorted(r.company for r in cj.dedupe_layoffs(spark, golden_dir).collect() if "cme" in r.company.lower())
    assert companies == [" Acme", "ACME", "Acme"]


def test_count_distinct_industries_counts_variants_and_blank(spark, golden_dir):
    assert cj.count_distinct_industries(spark, golden_dir).first()[0] == 6


def test_clean_layoffs(spark, golden_dir):
    got = cj.clean_layoffs(spark, golden_dir)
    assert [f.name for f in got.schema] == rp.clean_layoffs_frame(spark, golden_dir).columns
    assert key(tuples(got)) == key(CLEAN_ROWS)


def test_cleaning_audit(spark, golden_dir):
    got = tuples(cj.cleaning_audit(spark, golden_dir).orderBy("stage_no"))
    assert got == [
        (0, "raw", 14, 0),
        (1, "deduped", 11, 3),
        (2, "trimmed", 11, 1),
        (3, "industry_canon", 11, 1),
        (4, "country_canon", 11, 2),
        (5, "dated", 11, 10),
        (6, "blanks_nulled", 11, 1),
        (7, "filled", 11, 3),
        (8, "pruned", 10, 1),
        (9, "patched", 10, 2),
    ]


def test_global_summaries(spark, golden_dir):
    assert tuples(rp.max_measures(spark, golden_dir)) == [(100, "1.0")]
    assert tuples(rp.date_range(spark, golden_dir)) == [(D(2022, 1, 5), D(2023, 4, 1))]


def test_total_by_company(spark, golden_dir):
    got = tuples(rp.total_by_company(spark, golden_dir))
    assert got[:2] == [("ACME", 250), ("Coinly", 100)]
    assert sorted(got[2:4]) == [("Ballyhoo", 30), ("Oyster", 30)]
    assert got[4:] == [("Cafe", 8), ("Solo", 7), ("Bally Labs", None)]


def test_total_by_country_and_year(spark, golden_dir):
    assert tuples(rp.total_by_country(spark, golden_dir)) == [
        ("United States", 280), ("Germany", 100), ("U.K.", 30), ("Brazil", 8), ("Norway", 7)
    ]
    assert tuples(rp.total_by_year(spark, golden_dir)) == [(2022, 354), (2023, 64), (None, 7)]


def test_filters_and_sorts(spark, golden_dir):
    assert sorted(r.company for r in rp.brazil_germany_filter(spark, golden_dir).collect()) == ["Café", "Coinly"]
    assert [r.company for r in rp.full_layoffs_by_funds(spark, golden_dir).collect()] == ["Oyster", "Café"]


def test_monthly_running_total(spark, golden_dir):
    assert tuples(rp.monthly_running_total(spark, golden_dir)) == [
        ("2022-01", 200, 200), ("2022-03", 154, 354), ("2023-01", 4, 358), ("2023-02", 60, 418), ("2023-04", None, 418)
    ]


def test_company_rank_by_year(spark, golden_dir):
    got = sorted((r.years, r.ranking, r.company) for r in rp.company_rank_by_year(spark, golden_dir).collect())
    assert got == [
        (2022, 1, "ACME"), (2022, 2, "Coinly"), (2022, 3, "Cafe"),
        (2023, 1, "Ballyhoo"), (2023, 1, "Oyster"), (2023, 2, "Cafe"), (2023, 3, "Bally Labs"),
    ]
    rows = rp.company_rank_by_year(spark, golden_dir).collect()
    assert [r.ranking for r in rows] == sorted(r.ranking for r in rows)


def test_top_one_per_year_keeps_ties(spark, golden_dir):
    top = rp.top_companies(rp.clean_layoffs_frame(spark, golden_dir), 1)
    assert sorted((r.company, r.years) for r in top.collect()) == [("ACME", 2022), ("Ballyhoo", 2023), ("Oyster", 2023)]


def test_month_names_agree_on_dated_rows(spark, golden_dir):
    assert rp.month_name_check(spark, golden_dir).count() == 0
    case = {r.month_number: r.month_name for r in rp.month_name_case(spark, golden_dir).collect()}
    elt = {r.month_number: r.month_name for r in rp.month_name_elt(spark, golden_dir).collect()}
    assert case[None] == "---" and elt[None] is None
    assert case["03"] == elt["03"] == "March"


def test_empty_table(spark, scratch_dir):
    folder = layoffs_dir(spark, [], scratch_dir)
    assert rp.total_by_company(spark, folder).count() == 0
    assert tuples(cj.count_distinct_industries(spark, folder)) == [(0,)]
    assert tuples(rp.max_measures(spark, folder)) == [(None, None)]
    assert tuples(rp.date_range(spark, folder)) == [(None, None)]


def test_fill_never_matches_null_company(spark):
    rows = [(None, "x", "Retail", 1, None, None, None, None, None), (None, "y", None, 1, None, None, None, None, None)]
    filled = C.fill_from_peers(layoffs_frame(spark, rows), "company", "industry")
    assert sorted(r.industry or "" for r in filled.collect()) == ["", "Retail"]


def test_fill_takes_smallest_donor_and_keeps_values(spark):
    rows = [("Z", "a", i, 1, None, None, None, None, None) for i in ("Retail", "Food", None)]
    filled = C.fill_from_peers(layoffs_frame(spark, rows), "company", "industry")
    assert sorted(r.industry for r in filled.collect()) == ["Food", "Food", "Retail"]


def test_bad_dates_preview_null_and_rewrite_fails(spark):
    rows = [("A", "a", "x", 1, None, d, None, None, None) for d in ("2/30/2021", "3/6/21", "")]
    df = layoffs_frame(spark, rows)
    from attrition.functions.dates import parse_mdy

    assert [r[0] for r in df.select(parse_mdy("date")).collect()] == [None, None, None]
    with pytest.raises(PySparkException):
        C.normalize_date_text(df, "date").collect()
    with pytest.raises(PySparkException):
        clean_table(df).collect()


def test_lone_space_industry_is_not_blank(spark):
    rows = [("A", "a", " ", 1, None, None, None, None, None)]
    df = layoffs_frame(spark, rows)
    assert C.blank_to_null(df, "industry").first().industry == " "
    from attrition.functions.text import is_missing

    assert df.filter(is_missing("industry")).count() == 0


def test_fold_key_keeps_no_break_space_distinct(spark):
    rows = [("Acme ", "a", "Retail", 1, None, None, None, None, None), ("ACME\u00a0", "a", None, 1, None, None, None, None, None)]
    filled = C.fill_from_peers(layoffs_frame(spark, rows), "company", "industry")
    assert sorted((r.company, r.industry) for r in filled.collect()) == [("ACME\u00a0", None), ("Acme ", "Retail")]


def test_scan_refuses_a_changed_schema(spark, scratch_dir):
    from attrition.sources.tables import SchemaMismatch

    # A made-up export whose headcount column was stored as text.
    spark.createDataFrame([("A", "1")], "company string, total_laid_off string").write.parquet(
        f"{scratch_dir}/layoffs.parquet"
    )
    with pytest.raises(SchemaMismatch):
        cj.scan_layoffs(spark, scratch_dir)


def test_clean_layoffs_fails_and_commits_nothing_on_bad_date(spark, scratch_dir):
    import glob

    rows = [("A", "a", "x", 1, None, "1/5/2022", None, None, None), ("B", "b", "y", 2, None, "2/30/2023", None, None, None)]
    folder = layoffs_dir(spark, rows, scratch_dir)
    workspace = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(f"{workspace}/layoffs_clean-*"))
    with pytest.raises(PySparkException):
        cj.clean_layoffs(spark, folder)
    for made in set(glob.glob(f"{workspace}/layoffs_clean-*")) - before:
        assert not glob.glob(f"{made}/_SUCCESS") and not glob.glob(f"{made}/*.parquet")
