"""Feed jobs: validation splits every delivery once, upserts obey the batch law, landing and streams restart cleanly."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from attrition.operators import feed as fd
from attrition.plans import feed_jobs as fj
from attrition.sources.snapshot import LayoffSnapshot
from attrition.sources.tables import read_feed, read_layoffs
from layoff_rows import bag


def split_feed_into_files(spark, data_root, scale, folder, pieces=4):
    """Write the feed as ``pieces`` Parquet files in arrival order, to be streamed batch by batch."""
    feed = read_feed(spark, f"{data_root}/{scale}")
    bounds = feed.approxQuantile("feed_id", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = feed
        if edges[i] is not None:
            part = part.filter(F.col("feed_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("feed_id") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(pieces)]


def test_valid_and_quarantined_hold_each_delivery_once(spark, data_root):
    folder = f"{data_root}/odd"
    valid = fj.validate_feed(spark, folder).select("feed_id")
    bad = fj.quarantine_feed_dates(spark, folder).select("feed_id")
    ids = [r.feed_id for r in valid.unionByName(bad).collect()]
    distinct = duckdb.sql(f"SELECT count(DISTINCT feed_id) FROM '{folder}/layoff_feed.parquet'").fetchall()[0][0]
    assert len(ids) == len(set(ids)) == distinct


def test_upsert_in_batches_equals_one_pass(spark, data_root):
    deliveries = fd.distinct_deliveries(read_feed(spark, f"{data_root}/odd"))
    one_pass = fd.latest_versions(deliveries)
    target = deliveries.limit(0)
    for lo, hi in [(0, 0.3), (0.3, 0.7), (0.7, 1.01)]:
        batch = deliveries.filter((F.abs(F.xxhash64("feed_id")) % 100 >= lo * 100) & (F.abs(F.xxhash64("feed_id")) % 100 < hi * 100))
        target = fd.upsert_latest(target, batch)
    assert bag(target.collect()) == bag(one_pass.collect())


def test_stored_versions_do_not_depend_on_the_batches(spark, data_root, scratch_dir):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    third = F.pmod(F.hash("feed_id"), F.lit(3))
    for part in (2, 0, 2, 1):  # out of order, one of them twice
        stored = fj.land_latest_versions(spark, f"{scratch_dir}/events", feed.filter(third == part))
    assert bag(stored.collect()) == bag(fd.latest_versions(feed).select(*stored.columns).collect())


def test_landing_a_batch_twice_adds_nothing(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    snap = LayoffSnapshot.over(spark, f"{folder}/layoffs.parquet", f"{scratch_dir}/snapshot")
    batch = fj.feed_batch_events(read_feed(spark, folder))
    first = snap.append_batch(batch)
    n = snap.read().count()
    assert snap.append_batch(batch) == first
    assert snap.read().count() == n == read_layoffs(spark, folder).count() + batch.count()


def test_incremental_clean_is_the_same_however_the_feed_is_split(spark, data_root, scratch_dir):
    scale = "sf0.001"
    files = split_feed_into_files(spark, data_root, scale, f"{scratch_dir}/incoming")
    one_shot = fj.incremental_clean_feed(spark, f"{data_root}/{scale}")

    # Deliver the first two files, stop, then deliver the rest and resume from the same state.
    landing = f"{scratch_dir}/landing"
    for f in files[:2]:
        spark.read.parquet(f).write.mode("append").parquet(landing)
    root = f"{scratch_dir}/state"
    fj.run_incremental_clean(spark, landing, root, max_files_per_trigger=1)
    for f in files[2:]:
        spark.read.parquet(f).write.mode("append").parquet(landing)
    resumed = fj.run_incremental_clean(spark, landing, root, max_files_per_trigger=1)
    assert bag(resumed.collect()) == bag(one_shot.collect())


def test_stream_totals_match_latest_versions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    latest = fd.latest_versions(fd.valid_deliveries(fd.distinct_deliveries(read_feed(spark, folder))))
    assert bag(fj.stream_monthly_totals(spark, folder).collect()) == bag(fj.monthly_event_totals(latest).collect())
    assert bag(fj.stream_company_totals(spark, folder).collect()) == bag(fj.company_event_totals(latest).collect())


def test_landing_survives_a_stopped_append(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    snap = LayoffSnapshot.over(spark, f"{folder}/layoffs.parquet", f"{scratch_dir}/snapshot")
    batch = read_layoffs(spark, folder).limit(5)
    batch.write.parquet(f"{scratch_dir}/snapshot/batch-stopped")  # written, but never recorded
    snap.append_batch(batch, "five")
    assert snap.read().count() == read_layoffs(spark, folder).count() + 5
