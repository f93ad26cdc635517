"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from attrition.plans import reports as rp
from layoff_rows import duck


def test_distinct_companies_within_five_percent_and_exact_when_small(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.country: (r.rows, r.approx_companies) for r in rp.approx_distinct_companies_by_country(spark, folder).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).sql(rp.DISTINCT_COMPANIES_BY_COUNTRY_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for country, (rows, companies) in exact.items():
        assert got[country][0] == rows
        est = got[country][1]
        if companies <= 100:
            assert est == companies, country
        else:
            assert abs(est - companies) <= 0.05 * companies, country


def test_layoff_quantiles_are_observed_values_near_the_exact_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = rp.approx_layoff_quantiles_by_industry(spark, folder).collect()
    rows = duck(folder).sql(rp.LAYOFF_VALUES_BY_INDUSTRY_SQL).fetchall()
    values: dict[str, list[int]] = {}
    for _, label, total in rows:
        if total is not None:
            values.setdefault(label, []).append(total)
    assert {r.industry for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.industry])
        assert r.events == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vs))
            lo = vs.index(v) + 1
            hi = len(vs) - vs[::-1].index(v)
            slack = 0.01 * len(vs)
            assert lo - slack <= target <= hi + slack, (r.industry, q)


def test_top_companies_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = rp.approx_top_companies(spark, folder).collect()
    exact = {r[0]: r[1] for r in duck(folder).sql(rp.COMPANY_TOTALS_SQL).fetchall()}
    s = sum(v for v in exact.values() if v is not None)
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r.approx_total - exact[r.company]) <= 0.001 * s
    kth = sorted((v for v in exact.values() if v is not None), reverse=True)[len(got) - 1]
    names = {r.company for r in got}
    for name, v in exact.items():
        if v is not None and v > kth + 0.002 * s:
            assert name in names
