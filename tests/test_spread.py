"""Numbering and deduplication move rows little and never gather them in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition.operators import resolution
from attrition.operators.drilldown import missing_from_other, subtotals
from attrition.operators.followups import merge_reports, nearest_events
from attrition.operators.numbering import deduplicate, number_rows
from attrition.plans import cleaning_jobs as cj
from attrition.plans.clean import cleaning_audit
from layoff_rows import layoffs_dir, layoffs_frame

# Made-up events: 1,000 different rows, each twice, so that nearly all ordinals are 1 or 2.
PAIRS = [(f"Firm {i}", "Austin", "Retail", i, "0.5", "1/5/2022", "Seed", "Germany", 10) for i in range(1000)] * 2


@pytest.fixture
def whole_partitions(spark):
    """Keeps Spark from joining the small partitions of a test."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def largest_share(df, place) -> float:
    sizes = [r["count"] for r in df.groupBy(place.alias("place")).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("job", [cj.find_duplicates, cj.row_number_full_key, cj.row_number_partial_key, cj.row_number_by_company])
def test_rows_with_equal_ordinals_spread_over_tasks(spark, scratch_dir, whole_partitions, job):
    assert largest_share(job(spark, layoffs_dir(spark, PAIRS, scratch_dir)), F.spark_partition_id()) < 0.6


def test_numbered_table_is_written_by_many_tasks(spark, scratch_dir, whole_partitions):
    assert largest_share(cj.numbered_staging(spark, layoffs_dir(spark, PAIRS, scratch_dir)), F.input_file_name()) < 0.6


def test_copies_of_one_row_are_numbered_by_many_tasks(spark, scratch_dir, whole_partitions):
    numbered = cj.row_number_global(spark, layoffs_dir(spark, PAIRS[:1] * 2000, scratch_dir))
    assert largest_share(numbered, F.spark_partition_id()) < 0.6
    assert sorted(r.row_num for r in numbered.select("row_num").collect()) == list(range(1, 2001))


@pytest.mark.parametrize("job", [cj.row_number_partial_key, cj.row_number_full_key, cj.row_number_by_company, cj.row_number_global])
def test_numbered_rows_are_not_shuffled_again(spark, scratch_dir, capsys, job):
    job(spark, layoffs_dir(spark, PAIRS, scratch_dir)).explain()
    rows, offsets = capsys.readouterr().out.split("BroadcastExchange")
    assert "Exchange" not in rows and "Exchange" in offsets


def test_deduplication_shuffles_rows_once(spark, capsys):
    deduplicate(layoffs_frame(spark, PAIRS)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_audit_deduplicates_once(spark, capsys):
    cleaning_audit(layoffs_frame(spark, PAIRS)).explain()
    assert "Window" not in capsys.readouterr().out  # the peer fill reads stored rows


def clean_pairs(spark):
    return layoffs_frame(spark, PAIRS).withColumn("date", F.to_date("date", "M/d/yyyy"))


def test_reports_are_merged_without_a_join(spark, capsys):
    merge_reports(clean_pairs(spark)).explain()
    assert "Join" not in capsys.readouterr().out


def test_subtotals_shuffle_no_company_again_for_each_level(spark, capsys):
    subtotals(clean_pairs(spark), ["country", "industry"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(level") == 1

@pytest.fixture
def small_batches(spark):
    """Lets rows reach Python three at a time, so that groups go on from batch to batch."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, "3")
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("parts", [1, 5])
def test_groups_are_numbered_across_batches_and_partitions(spark, small_batches, parts):
    rows = [(c, n) for c, count in ((None, 7), ("", 1), ("ACME", 4), ("acm\u00e9", 9), ("b", 3), ("c", 1)) for n in [None, *range(count - 1)]]
    df = spark.createDataFrame(rows, "c string, n int").repartitionByRange(parts, "n")
    group = lambda c: c and c.lower().replace("\u00e9", "e")
    order = lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0)
    want = {}
    for r in sorted(rows, key=order):
        want.setdefault(group(r[0]), []).append(r)
    found = [(r.c, r.n, r.row_num) for r in number_rows(df, ["c"]).collect()]
    assert sorted(found, key=order) == sorted([(*r, i) for g in want.values() for i, r in enumerate(g, 1)], key=order)


def test_deduplicated_rows_lie_in_order(spark):
    tasks = deduplicate(layoffs_frame(spark, PAIRS)).select(F.spark_partition_id(), "company").collect()
    assert len(tasks) == 1000 and tasks == sorted(tasks)


@pytest.fixture
def count_shuffles(spark, capsys):
    """Counts the shuffles that a frame plans when nothing is small enough to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")

    def count(df) -> int:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    yield count
    spark.conf.unset(name)


def test_reconciliation_shuffles_each_side_once(spark, count_shuffles):
    events = layoffs_frame(spark, PAIRS)
    assert count_shuffles(missing_from_other(events, layoffs_frame(spark, PAIRS[:9]), ["company", "location"], ["date"])) == 2


def test_nearest_events_are_found_in_one_shuffle(spark, count_shuffles):
    events = layoffs_frame(spark, PAIRS).select("company", "location", F.lit("2022-01-05").cast("date").alias("date"))
    assert count_shuffles(nearest_events(events, events)) == 1


def test_names_are_linked_in_one_shuffle(spark, scratch_dir, count_shuffles, monkeypatch):
    store, found = resolution.materialize, {}

    def counted(df, name):
        found.setdefault(name, count_shuffles(df))
        return store(df, name)

    monkeypatch.setattr(resolution, "materialize", counted)
    resolution.link_cores(spark.createDataFrame([("qorvanta",), ("qorvamta",)], "core string"), 6)
    assert found["name_links"] == 1
