"""Shards that each mirror the mix of sources, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked there.  Sorted by rank
over source size, rows of all sources interleave in proportion, so any cut of that order
has the mix of the whole.  Equal cuts give shards whose row counts differ by one at most.

Both rankings are distributed: rows fall into many small buckets by the value they are
sorted by, and a bucket's offset is the number of rows in the buckets before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.samples import unit_hash

BUCKET_ROWS = 20_000
"""Rows that one bucket, and so one sort, holds on average."""


def _ranked(rows: DataFrame, group: str, value: Column, ties: list[str], buckets: int, name: str) -> DataFrame:
    """Add ``name``, the rank from 0 by ``value`` (in 0 to 1) within ``group``, and ``name_of``, the group's size."""
    rows = rows.withColumn("_value", value).withColumn("_bucket", F.least(F.floor(F.col("_value") * buckets), F.lit(buckets - 1)))
    counts = rows.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    offsets = counts.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_at"),
        (F.sum("_n").over(whole.orderBy("_bucket")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(whole).alias(f"{name}_of"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("_value", *ties))
    return (
        rows.withColumn("_within", within)
        .join(offsets, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn(name, F.col("_before") + F.col("_within") - 1)
        .drop("_value", "_bucket", "_within", "_group", "_at", "_before")
    )


def shard_by_source(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in the shard, from 0 without gaps).

    Only keys are ranked; texts and other columns move once, to meet their place.  Rows
    without a source form a source of their own.  Rows equal in id, source and text are
    interchangeable.  Existing columns ``shard`` and ``slot`` are replaced.  An empty table
    stays empty.
    """
    kept = docs.drop("shard", "slot")
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(key.alias("key"), source.alias("source")).withColumn("copy", copy)
    total = docs.count()
    buckets = max(1, total // BUCKET_ROWS)
    ranked = _ranked(rows, "source", unit_hash("key", "copy", seed=seed), ["key", "copy"], buckets, "rank").withColumn("all", F.lit(0))
    share = (F.col("rank") + unit_hash("source", seed=seed)) / F.col("rank_of")  # each source starts at its own place, so small ones do not gather
    placed = _ranked(ranked, "all", share, ["source", "key", "copy"], buckets, "place")
    cut = F.expr(f"place * {shards}L div {max(1, total)}L")
    first = F.expr(f"(shard * {max(1, total)}L + {shards - 1}L) div {shards}L")
    found = placed.select("key", "copy", cut.cast("int").alias("shard"), "place").select("key", "copy", "shard", (F.col("place") - first).alias("slot"))
    packed = kept.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row")).withColumn("copy", copy)
    # Joined by key alone, so that the rows stay where numbering their copies has put them.
    found = found.withColumnsRenamed({"key": "_key", "copy": "_copy"})
    met = (F.col("key") == F.col("_key")) & (F.col("copy") - F.col("_copy") == 0)
    return packed.join(found, met).select("row.*", "shard", "slot")
