"""Bad dates stop every job that cleans, stored input is never overwritten, and copies expand evenly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition.operators.numbering import COPIES, START, expand_copies
from attrition.plans import cleaning_jobs, reports
from attrition.sources.tables import write_table
from layoff_rows import GOLDEN_ROWS, layoffs_dir

# Made up: the only unreadable date is on a row without measures, which cleaning deletes.
BAD_ROW = ("Ghost", "Reno", "Media", None, None, "2/30/2023", "Seed", "Norway", 1)


@pytest.mark.parametrize(
    "job",
    [
        cleaning_jobs.clean_layoffs, cleaning_jobs.drop_rows_without_measures, cleaning_jobs.patch_bally_industry,
        cleaning_jobs.bally_rows_clean, cleaning_jobs.cleaning_audit, reports.total_by_company,
        reports.full_layoff_events,
    ],
)
def test_a_bad_date_fails_the_job_though_its_row_is_deleted(spark, scratch_dir, job):
    folder = layoffs_dir(spark, [*GOLDEN_ROWS, BAD_ROW], scratch_dir)
    assert cleaning_jobs.dedupe_layoffs(spark, folder).filter("company = 'Ghost'").count() == 1
    with pytest.raises(Exception, match="not month/day/year"):
        job(spark, folder).collect()


def test_overwriting_an_input_is_refused(spark, scratch_dir):
    path = f"{scratch_dir}/a table"
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError, match="input of the same job"):
        write_table(spark.read.parquet(path).filter("id > 2"), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5


def test_copies_are_numbered_alike_whatever_the_piece_size(spark):
    starts = spark.createDataFrame([("a", 7, 1), ("b", 1, 8), ("c", 3, 9)], f"x string, {COPIES} long, {START} long")
    for piece in (1, 3, 100):
        got = expand_copies(starts, ["x"], "n", piece).orderBy("n").agg(F.collect_list("x"), F.collect_list("n")).first()
        assert "".join(got[0]) == "aaaaaaabccc" and got[1] == list(range(1, 12))
