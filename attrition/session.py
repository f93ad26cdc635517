"""Where jobs keep the tables they write, and small session helpers.

Jobs that create tables (staging copies, numbered tables, stream outputs and
their progress logs) write them under one shared folder that the session
names: ``spark.checkpoint.dir``, which must point at shared storage visible to
every executor (and survives the loss of any one of them).  A job never
writes over its input: every table it creates goes to a fresh, uniquely named
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs, read from the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder where jobs may write tables"
        )
    return folder.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace for a table called ``name``."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used where a job must fix a partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the workspace and read it back.

    This cuts the lineage of a long plan so that later jobs, and task retries
    after a lost executor, restart from the stored table rather than from the
    raw input.  Parquet keeps the schema, including column order and types.
    """
    spark = df.sparkSession
    location = fresh_location(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
