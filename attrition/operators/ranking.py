"""Rankings, top-N per group and running totals.

A dense rank depends only on the distinct values within a partition, so it is
computed on distinct (partition, value) pairs: a hash aggregate with
map-side combine, then a window per partition over those pairs, joined back
on (partition, value).  A partition's window holds its distinct values, not
its rows: for totals of head counts that is bounded by the range of the
totals, however many companies share a year.  The rank table is joined back
with adaptive execution choosing a broadcast when its measured size is under
the threshold, and a sort-merge join (with skewed partitions split) otherwise.

Top-N per group keeps the built-in window: Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most the
rows of its own N best values per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.filters import qualify



def dense_rank_within(df: DataFrame, partition: list[str], value: str, name: str = "ranking") -> DataFrame:
    """Add ``name``: dense rank of ``value`` within ``partition``, largest first, NULLs last.

    Equal values share a rank and the next distinct value takes the next
    integer.  NULL values rank after all others, sharing one rank.
    """
    values = df.select(*partition, F.col(value).alias("_value")).distinct()
    spec = Window.partitionBy(*partition).orderBy(F.col("_value").desc_nulls_last())
    ranks = values.select(
        *[F.col(p).alias(f"_r_{p}") for p in partition], "_value", F.dense_rank().over(spec).alias(name)
    )
    conds = [df[p].eqNullSafe(ranks[f"_r_{p}"]) for p in partition] + [df[value].eqNullSafe(ranks["_value"])]
    joined = df.join(ranks, reduce(lambda a, b: a & b, conds), "inner")
    return joined.select(*[df[c] for c in df.columns], ranks[name])


def top_dense_within(df: DataFrame, partition: list[str], value: str, n: int, name: str = "ranking") -> DataFrame:
    """Rows whose dense rank of ``value`` within ``partition`` is at most ``n`` (ties kept)."""
    spec = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return qualify(df, name, F.dense_rank().over(spec), lambda rank: rank <= n)


def running_total(
    df: DataFrame, order: str, value: str, out: str, partition: list[Column | str] | None = None
) -> DataFrame:
    """Add ``out``: the sum of non-NULL ``value`` over this and all earlier rows by ``order``.

    NULL while every value so far is NULL.  Meant for one row per period (a
    month), so each partition holds one row per period and stays small.
    """
    spec = Window.orderBy(order) if not partition else Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(out, F.sum(value).over(spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
