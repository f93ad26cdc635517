"""An append-only layoffs snapshot that feed batches land in, once each.

The snapshot is a list of Parquet locations kept in a small log: first the
layoffs table, read where it lies, then one folder per landed batch.  A batch
is named by its content (row count and an order-independent sum of row
hashes), and its folder is logged only when fully written.  So existing rows
are never copied or rewritten, landing a batch again adds nothing, and an
append that stopped half way is invisible and can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.files import exists
from attrition.sources.tables import LAYOFFS_SCHEMA, conform, read_declared

BASE = "base"


def content_id(df: DataFrame) -> str:
    """A name for a batch that depends only on its bag of rows."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("h")).first()
    return f"{r['n']}-{int(r['h'] or 0) % (1 << 64):016x}"


class LayoffSnapshot:
    """A layoffs table recorded at ``location`` that grows by whole, idempotent batch appends."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log_path = f"{self.location}/_batches"

    @classmethod
    def over(cls, spark: SparkSession, table: str, location: str) -> LayoffSnapshot:
        """A new snapshot at ``location`` that starts with the layoffs table stored at ``table``."""
        read_declared(spark, table, LAYOFFS_SCHEMA)
        snap = cls(spark, location)
        snap._record(BASE, table)
        return snap

    def _record(self, batch: str, path: str) -> None:
        # One row in one file: the entry appears whole or not at all.
        entry = self.spark.createDataFrame([(batch, path)], "batch string, path string")
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def landed(self) -> dict[str, str]:
        """Location of every landed batch; if two runs landed the same one, a single location counts."""
        if not exists(self.spark, self.log_path):
            return {}
        log = self.spark.read.schema("batch string, path string").parquet(self.log_path)
        return {r["batch"]: r["path"] for r in log.groupBy("batch").agg(F.min("path").alias("path")).collect()}

    def append_batch(self, rows: DataFrame, batch: str | None = None) -> str:
        """Land ``rows`` (nine event columns, by position) once; return the batch id used."""
        typed = conform(rows, LAYOFFS_SCHEMA)
        batch = batch or content_id(typed)
        if batch not in self.landed():
            path = f"{self.location}/batch-{uuid.uuid4().hex}"
            typed.write.parquet(path)
            self._record(batch, path)
        return batch

    def read(self) -> DataFrame:
        """Every row of every landed batch, with the nine layoffs columns."""
        return self.spark.read.schema(LAYOFFS_SCHEMA).parquet(*self.landed().values())
