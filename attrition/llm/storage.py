"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    A local session without one gets a new temporary folder; a cluster without one is an
    error, since its machines share no disk.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared folder, with their lineage cut."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder as Parquet and read again."""
    path = f"{shared_folder(rows.sparkSession)}/table-{uuid.uuid4()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
