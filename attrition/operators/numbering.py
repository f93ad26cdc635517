"""Row numbering, deduplication and duplicate listing that stay distributed under skew.

Rows are numbered 1..n inside groups of rows that compare equal on some key
columns (text ignoring case and accents, NULL equal to NULL), in binary order
of all columns, NULLs first.  Rows identical in binary take consecutive numbers
in any order, so they are interchangeable.

The work never sends a whole group to one task:

* To number all rows, they are range-partitioned in (group, order) order, where
  a tie breaker lets even identical rows part.  Each partition is sorted and
  numbered in one pass and stored in the workspace, so that each row keeps its
  partition.  A group that spans partitions takes an offset from the first and
  last row of every partition.  That table is the only thing broadcast, and its
  size is bounded by the partition count, not by the data.
* To find duplicates, where a group is only the case and accent spellings of one
  row, identical rows that arrive together are first combined to one row with a
  copy count, so a row that makes up a third of the table leaves each task as a
  few rows.  A single shuffle then brings each group together, and a window gives
  each row the number of its first copy.  Surplus copies are expanded back to
  rows: cut into pieces of bounded size, spread over all partitions and then
  expanded, so no single task generates a hot group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from attrition.functions.packing import repartition_packed
from attrition.functions.text import compare_key
from attrition.session import materialize, shuffle_partitions

COPIES = "_copies"
START = "_start"
NEAR = "_near"

# Most copies of a row that one task expands at a time.
EXPAND_PIECE = 1 << 16

# Rows that a task combines and sorts at a time before it sends them on.
CHUNK = 1 << 18

# Tasks that share the rows of one value of the columns that rows are kept together by.
SHARES = 4


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def with_copies(df: DataFrame) -> DataFrame:
    """Rows of ``df`` with a copy count in ``_copies``: identical rows of one chunk become one row.

    Nothing is shuffled, so a row can come back several times, each time with a part of its copies.
    A chunk is sorted by the columns with the fewest values first: like rows then follow each other
    and take less room in the next shuffle.
    """
    names = df.columns

    def counted(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(chunk).group_by(names).aggregate([([], "count_all")])
        rows = rows.select([*names, "count_all"]).rename_columns([*names, COPIES])
        order = sorted(range(len(names)), key=lambda i: pc.count_distinct(rows.column(i)).as_py())
        yield from rows.sort_by([(names[i], "ascending") for i in order]).to_batches(max_chunksize=1 << 14)

    def count_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = [], 0
        for batch in batches:
            chunk.append(batch)
            held += batch.num_rows
            if held >= CHUNK:
                yield from counted(chunk)
                chunk, held = [], 0
        if held:
            yield from counted(chunk)

    return df.mapInArrow(count_equal, StructType([*df.schema.fields, StructField(COPIES, LongType())]))


def binary_order(columns: list[str]) -> list[Column]:
    """Ascending binary order of the columns, NULLs first."""
    return [_q(c).asc_nulls_first() for c in columns]


def _group_keys(df: DataFrame, group_cols: list[str]) -> list[Column]:
    return [compare_key(df, c) for c in group_cols]


def _grouped(df: DataFrame, group_cols: list[str], within: tuple[str, ...] = ()) -> tuple[DataFrame, list[Column]]:
    """Rows of ``df`` with copy counts, each group in one partition, and the columns that make a window over it.

    Only a hash of the keys travels with the rows; the window computes the keys themselves.  It
    sorts by the keys first, so that like rows lie together and take little room wherever they go next.
    ``within`` names columns that are equal in a group; rows that agree on them go to few partitions.
    """
    keys = _group_keys(df, group_cols)
    near = F.pmod(F.hash(*keys), F.lit(SHARES)) if within else F.hash(*keys)
    return repartition_packed(with_copies(df).withColumn(NEAR, near), *within, NEAR), [*[_q(c) for c in within], *keys, F.col(NEAR)]


def _starts_windowed(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows with copy counts and the number of their first copy, for groups of few different rows."""
    rows, group = _grouped(df, group_cols)
    spec = Window.partitionBy(*group).orderBy(*binary_order(df.columns))
    before = F.sum(COPIES).over(spec.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn(START, F.coalesce(before, F.lit(0)) + F.lit(1)).drop(NEAR)


def _count_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sorted rows, without ``keys``, and their number ``_local`` in their partition's run of equal keys.

    ``_opens`` marks the rows of a partition's first run, ``_edge`` its first and its last row.
    """
    names = [c for c in rows.columns if c not in keys]
    added = [StructField("_local", LongType()), StructField("_opens", BooleanType()), StructField("_edge", BooleanType())]
    schema = StructType([*[rows.schema[c] for c in names], *added])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(batch: pa.RecordBatch, *columns: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *map(pa.array, columns)], names=schema.names)

        before, last, opens, held = None, 0, True, None
        for batch in batches:
            if not batch.num_rows:
                continue
            at = np.arange(batch.num_rows)
            edge = (at == 0) & (before is None)
            begins = np.zeros(batch.num_rows, bool)
            for k in keys:
                values = [(before or batch.slice(0, 1)).column(k), batch.column(k)]
                codes = pa.concat_arrays(values).dictionary_encode("encode").indices.to_numpy()
                begins |= codes[1:] != codes[:-1]
            start = np.maximum.accumulate(np.where(begins, at, -1 - last))
            local, opening = at - start + (start >= 0), (start < 0) & opens
            if held:
                yield counted(*held)
            held = batch, local, opening, edge
            before, last, opens = batch.slice(batch.num_rows - 1), int(local[-1]), bool(opening[-1])
        if held:
            held[-1][-1] = True
            yield counted(*held)

    return rows.mapInArrow(count, schema)


def number_rows(df: DataFrame, group_cols: list[str], name: str = "row_num") -> DataFrame:
    """Add ``name``: 1..n within groups equal on ``group_cols``, in binary row order.

    ``group_cols`` may be empty to number the whole table.  One group, or the
    copies of one row, may be most of the table.
    """
    columns = df.columns
    keys = _group_keys(df, group_cols)
    gk = [f"_g{i}" for i in range(len(keys))]

    # Range partitioning on (group, order, tie) spreads a hot group over many partitions.
    # Range bounds come from a sample, so the partition of a row is fixed by
    # storing it once; the offsets and the rows below then read the same table.
    order = [*[k.asc_nulls_first() for k in keys], *binary_order(columns)]
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order, F.col("_tie"))
    ranged = ranged.select(*[_q(c) for c in columns], F.spark_partition_id().alias("_part"), *[k.alias(n) for k, n in zip(keys, gk)])
    stored = materialize(_count_runs(ranged.sortWithinPartitions(*binary_order([*gk, *columns])), gk), "numbering")

    # Only the first and last group of a partition can continue in a neighbour.
    edges = stored.filter("_edge").select("_part", "_local", "_opens", *[k.alias(n) for k, n in zip(keys, gk)])
    ends = edges.groupBy("_part", *gk).agg(F.max("_local").alias("_here"), F.bool_or("_opens").alias("_first"))
    before = Window.partitionBy(*gk).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.withColumn("_earlier", F.sum("_here").over(before)).filter("_first").select(F.col("_part").alias("_of"), "_earlier")

    joined = stored.join(F.broadcast(offsets), F.col("_opens") & (F.col("_part") == F.col("_of")), "left")
    number = F.coalesce("_earlier", F.lit(0)) + F.col("_local")
    return joined.select(*[_q(c) for c in columns], number.cast("int").alias(name))


def expand_copies(starts: DataFrame, columns: list[str], name: str, piece: int = EXPAND_PIECE) -> DataFrame:
    """One output row per copy, numbered ``_start``, ``_start + 1``, ...

    Copies are cut into pieces of at most ``piece`` rows, which a hash shuffle
    spreads over all partitions before they are expanded.  The hash takes in the
    row itself, since most rows have the same start.
    """
    keep = [_q(c) for c in columns]
    zero = F.lit(0).cast("long")
    pieces = starts.select(
        *keep, START, COPIES, F.explode(F.sequence(zero, F.col(COPIES) - 1, F.lit(piece).cast("long"))).alias("_from")
    ).repartition(shuffle_partitions(starts.sparkSession), "_from", START, *keep)
    size = F.least(F.lit(piece).cast("long"), F.col(COPIES) - F.col("_from"))
    numbered = pieces.select(*keep, START, "_from", F.explode(F.sequence(zero, size - 1)).alias("_i"))
    return numbered.select(*keep, (F.col(START) + F.col("_from") + F.col("_i")).cast("int").alias(name))


def surplus_copies(df: DataFrame, name: str = "row_num") -> DataFrame:
    """Rows that deduplication deletes, with their ordinal (2..n) in the full-row group."""
    starts = _starts_windowed(df, df.columns)
    kept = (F.col(START) == 1).cast("long")
    surplus = starts.select(*[_q(c) for c in df.columns], (F.col(START) + kept).alias(START), (F.col(COPIES) - kept).alias(COPIES))
    return expand_copies(surplus.filter(F.col(COPIES) > 0), df.columns, name)


def deduplicate(df: DataFrame, *, with_group_size: str | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per group of rows equal on every column (text ignoring case and accents).

    The survivor is the group's smallest row in binary order, NULLs first, with
    its values unchanged.  ``with_group_size`` names an optional extra column
    holding how many input rows the group had.  ``within`` names columns whose
    equal values stay together in few partitions, sorted by them.
    """
    columns = df.columns
    rows, group = _grouped(df, columns, within)
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*binary_order(columns))))
    extra = []
    if with_group_size:
        ranked = ranked.withColumn(with_group_size, F.sum(COPIES).over(Window.partitionBy(*group)))
        extra = [with_group_size]
    return ranked.filter(F.col("_rank") == 1).select(*[_q(c) for c in columns], *extra)


def deduplicate_few(df: DataFrame) -> DataFrame:
    """The rows of :func:`deduplicate`, for a stored table with few duplicates: most rows stay where they are.

    Only a hash of each row is shuffled.  Rows whose hash occurs once have no duplicate; the others,
    with a few whose hash agrees by chance, are compared in full.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*_group_keys(df, df.columns)))
    repeated = materialize(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated_hashes")
    again = hashed.join(repeated, "_hash", "left_semi").select(*[_q(c) for c in df.columns])
    alone = hashed.join(repeated, "_hash", "left_anti").select(*[_q(c) for c in df.columns])
    return alone.unionByName(materialize(deduplicate(again), "compared_rows"))
