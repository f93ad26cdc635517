"""Laws the operators must keep, checked on small generated tables (hypothesis) and the odd tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attrition.operators import cleaning as C
from attrition.operators.numbering import deduplicate, number_rows, surplus_copies
from attrition.operators.ranking import dense_rank_within
from attrition.plans import reports as rp
from attrition.sources.tables import read_layoffs
from layoff_rows import bag, layoffs_frame

# Small made-up alphabets so that generated rows collide often: case, accent and padding variants.
COMPANIES = st.sampled_from(["Acme", "ACME", " Acme", "Acmé", "acme ", "Beta", None])
INDUSTRIES = st.sampled_from(["Retail", "retail", "", " ", "Crypto Currency", None])
ROW = st.tuples(
    COMPANIES,
    st.sampled_from(["Austin", None]),
    INDUSTRIES,
    st.sampled_from([4, 100, None]),
    st.sampled_from(["1", "0.5", None]),
    st.sampled_from(["1/5/2022", "03/07/2022", None]),
    st.sampled_from(["Seed", None]),
    st.sampled_from(["United States.", "Germany", None]),
    st.sampled_from([10, None]),
)
FAST = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(ROW, min_size=0, max_size=15))
def test_dedupe_is_idempotent_and_complements_duplicates(spark, rows):
    raw = layoffs_frame(spark, rows)
    once = deduplicate(raw)
    assert bag(once.collect()) == bag(deduplicate(once).collect())
    dupes = surplus_copies(raw).drop("row_num")
    assert bag(once.unionByName(dupes).collect()) == bag(rows)


@FAST
@given(st.lists(ROW, min_size=0, max_size=15))
def test_fill_keeps_rows_and_present_values(spark, rows):
    raw = C.blank_to_null(layoffs_frame(spark, rows), "industry")
    filled = C.fill_from_peers(raw, "company", "industry")
    before = raw.collect()
    after = filled.collect()
    assert len(after) == len(before)
    present = Counter(tuple(r) for r in before if r.industry is not None)
    assert not present - Counter(tuple(r) for r in after)


@FAST
@given(st.lists(ROW, min_size=1, max_size=15), st.integers(min_value=1, max_value=5))
def test_numbering_does_not_depend_on_partitioning(spark, rows, parts):
    raw = layoffs_frame(spark, rows)
    for groups in ([], ["company"], ["company", "industry"]):
        a = number_rows(raw.repartition(parts), groups)
        b = number_rows(raw.coalesce(1), groups)
        assert bag(a.collect()) == bag(b.collect())
        nums = sorted(r.row_num for r in a.collect()) if not groups else None
        if nums is not None:
            assert nums == list(range(1, len(rows) + 1))


def test_dense_rank_matches_window(spark, data_root):
    totals = rp._yearly(rp.clean_layoffs_frame(spark, f"{data_root}/odd"), "company")
    ours = dense_rank_within(totals, ["years"], "total_laid_off")
    from pyspark.sql import Window

    builtin = totals.withColumn(
        "ranking", F.dense_rank().over(Window.partitionBy("years").orderBy(F.col("total_laid_off").desc_nulls_last()))
    )
    assert bag(ours.collect()) == bag(builtin.collect())


def test_running_total_ends_at_dated_sum(spark, data_root):
    clean = rp.clean_layoffs_frame(spark, f"{data_root}/odd")
    last = rp.monthly_totals_running(clean).collect()[-1].rolling_total
    assert last == clean.filter(F.col("date").isNotNull()).agg(F.sum("total_laid_off")).first()[0]


def test_raw_read_keeps_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    import duckdb

    n = duckdb.sql(f"SELECT count(*) FROM '{folder}/layoffs.parquet'").fetchall()[0][0]
    assert read_layoffs(spark, folder).count() == n


# Made-up deliveries: few events, tied arrival times, and repeated copies of a delivery.
DELIVERY = st.tuples(
    st.sampled_from(["E1", "E2", "E3"]),
    st.integers(min_value=0, max_value=3),
    st.sampled_from([4, 100, None]),
    st.booleans(),
)


@FAST
@given(st.lists(DELIVERY, min_size=1, max_size=20), st.integers(min_value=1, max_value=4))
def test_upsert_by_event_ignores_batch_split_and_ties(spark, deliveries, batches):
    import datetime as dt

    from attrition.operators.feed import latest_versions, upsert_latest

    base = dt.datetime(2023, 1, 1)
    rows = []
    for feed_id, (event, hour, total, repeated) in enumerate(deliveries, start=1):
        row = (feed_id, event, base + dt.timedelta(hours=hour), total)
        rows += [row, row] if repeated else [row]
    schema = "feed_id long, event_ref string, received_at timestamp, total_laid_off int"
    df = spark.createDataFrame(rows, schema).distinct()
    want = {}
    for r in set(rows):
        if r[1] not in want or (r[2], r[0]) > (want[r[1]][2], want[r[1]][0]):
            want[r[1]] = r
    target = df.limit(0)
    for b in range(batches):
        target = upsert_latest(target, df.filter(F.col("feed_id") % batches == b))
    assert bag(target.collect()) == bag(want.values()) == bag(latest_versions(df).collect())


@FAST
@given(st.lists(st.tuples(COMPANIES, st.sampled_from([4, 100, None])), min_size=0, max_size=20))
def test_grouped_total_matches_plain_grouping(spark, pairs):
    from attrition.functions.text import fold_text
    from attrition.operators.aggregates import total_by

    rows = [(c, None, None, t, None, None, None, None, None) for c, t in pairs]
    got = total_by(layoffs_frame(spark, rows), [("company", "company")]).collect()
    groups: dict = {}
    for c, t in pairs:
        key = None if c is None else fold_text(c)
        label, total = groups.get(key, (c, None))
        label = c if label is None or (c is not None and c < label) else label
        groups[key] = (label, total if t is None else (total or 0) + t)
    assert bag(got) == bag(groups.values())


@FAST
@given(st.lists(ROW, min_size=0, max_size=15))
def test_row_numbers_follow_binary_order_within_groups(spark, rows):
    from attrition.functions.text import fold_text

    def order_key(r):
        return tuple((v is not None, v if v is not None else 0) for v in r)

    def group_key(r, idx):
        return tuple(fold_text(r[i]) if isinstance(r[i], str) else r[i] for i in idx)

    raw = layoffs_frame(spark, rows)
    for names in (["company"], ["company", "industry", "total_laid_off", "percentage_laid_off", "date"]):
        idx = [raw.columns.index(n) for n in names]
        groups: dict = {}
        for r in rows:
            groups.setdefault(group_key(r, idx), []).append(r)
        want = [tuple(r) + (i,) for g in groups.values() for i, r in enumerate(sorted(g, key=order_key), start=1)]
        assert bag(number_rows(raw, names).collect()) == bag(want)
