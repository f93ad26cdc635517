"""Physical plans: no Python in the row path, partial group limits for top-k, no single-task exchanges of rows."""

from __future__ import annotations

import pytest

from attrition.plans import cleaning_jobs as cj
from attrition.plans import feed_jobs as fj
from attrition.plans import reports as rp

LAZY_JOBS = [
    cj.dedupe_layoffs, cj.find_duplicates, cj.row_number_global, cj.row_number_by_company,
    cj.fill_industry_from_peers, cj.cleaning_audit, cj.company_spellings, cj.apply_label_rules,
    rp.total_by_company, rp.total_by_company_year, rp.company_rank_by_year, rp.top5_companies_per_year,
    rp.monthly_running_total, rp.country_running_total, rp.max_measures, rp.approx_distinct_companies_by_country,
    rp.approx_layoff_quantiles_by_industry, rp.approx_top_companies,
    fj.feed_revision_history, fj.feed_repeats_by_source, fj.late_arrivals_by_month, fj.arrival_lag_quantiles,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_top_k_and_dedupe_use_partial_group_limits(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert "WindowGroupLimit" in plan(rp.top5_companies_per_year(spark, folder))
    assert "WindowGroupLimit" in plan(cj.dedupe_layoffs(spark, folder))


def test_text_groups_hash_aggregate_before_merging_spellings(spark, data_root):
    text = plan(rp.total_by_company(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate(keys=[company" in text


@pytest.mark.parametrize(
    "job,columns",
    [
        (fj.late_arrivals_by_month, {"feed_id", "received_at", "date"}),
        (fj.arrival_lag_quantiles, {"feed_id", "source", "received_at", "date"}),
        (fj.feed_restatements_by_month, {"feed_id", "event_ref", "received_at", "date", "total_laid_off"}),
    ],
    ids=["late_arrivals", "lag_quantiles", "restatements"],
)
def test_feed_summaries_read_only_needed_columns(spark, data_root, job, columns):
    import re

    text = plan(job(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        assert {field.split(":")[0] for field in schema.split(",")} == columns
