"""Grouped totals and global summaries.

Text group keys compare ignoring case and accents, and each group is labelled
with its smallest spelling in binary order.  A string minimum cannot live in
a hash-aggregate buffer, so totals are computed in two phases:

1. a hash aggregate on the plain (binary) key values, with map-side partial
   aggregation, which reduces the rows to one per distinct spelling;
2. a merge of spellings that compare equal, over those few rows only.

A hot key (one company holding a large share of the rows) costs nothing extra:
phase 1 combines it inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.text import ci

MEASURE = "total_laid_off"
TOTAL = "total_laid_off_sum"


def total_by(
    df: DataFrame,
    keys: list[tuple[str, Column | str]],
    text_keys: list[str] | None = None,
    measure: str = MEASURE,
    out: str = TOTAL,
) -> DataFrame:
    """Sum ``measure`` per group of ``keys`` (name, expression) pairs.

    ``text_keys`` lists the key names compared ignoring case and accents; by
    default every string-typed key.  Each of them has one label everywhere, its
    smallest spelling in ``df``: a company has the same name in every year.  The
    sum skips NULLs and is NULL when the whole group is NULL.  A NULL key is a
    group of its own.  Output columns are the key names then ``out``, unordered.
    """
    names = [n for n, _ in keys]
    merged, text_keys = _merge_spellings(df, keys, text_keys, measure, out)
    if not text_keys or len(names) == 1:
        return merged.select(*names, out)
    # A value's window holds one row per combination with the other keys, such as its years.
    labels = {n: F.min(n).over(Window.partitionBy(f"_k_{n}")) for n in text_keys}
    return merged.select(*[labels[n].alias(n) if n in labels else n for n in names], out)


def _merge_spellings(
    df: DataFrame, keys: list[tuple[str, Column | str]], text_keys: list[str] | None, measure: str, out: str
) -> tuple[DataFrame, list[str]]:
    """Totals per group, each with its own smallest spelling and its fold keys ``_k_<name>``; the text keys.

    With one text key among others, all groups of a value end in one task, where its window needs them.
    """
    exprs = [(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in keys]
    names = [n for n, _ in keys]
    first = df.groupBy(*exprs).agg(F.sum(measure).alias("_part_sum"))
    if text_keys is None:
        text_keys = [n for n in names if first.schema[n].dataType.typeName() == "string"]
    if not text_keys:
        return first.withColumnRenamed("_part_sum", out), []
    others = [n for n in names if n not in text_keys]
    folded = first.select("*", *[ci(n).alias(f"_k_{n}") for n in text_keys])
    if others and len(text_keys) == 1:
        folded = folded.repartition(f"_k_{text_keys[0]}")
    merged = folded.groupBy(*[f"_k_{n}" for n in text_keys], *others).agg(
        *[F.min(n).alias(n) for n in text_keys], F.sum("_part_sum").alias(out)
    )
    return merged, text_keys


def yearly_totals(df: DataFrame, name: str, date: str = "date", measure: str = MEASURE) -> DataFrame:
    """Sum ``measure`` per value of the text column ``name`` and calendar year of ``date`` (NULL for undated rows).

    Output: ``name``, the value's smallest spelling in ``df``; ``dated_name``, its smallest
    spelling in dated rows; ``year``; ``total_laid_off_sum``.
    """
    merged, _ = _merge_spellings(df, [(name, name), ("year", F.year(date))], [name], measure, TOTAL)
    value = Window.partitionBy(f"_k_{name}")
    dated = F.when(F.col("year").isNotNull(), F.col(name))
    return merged.select(F.min(name).over(value).alias(name), F.min(dated).over(value).alias("dated_name"), "year", TOTAL)


def largest_first(df: DataFrame, total: str, *tie_break: Column | str) -> DataFrame:
    """Order by ``total`` descending with NULLs last, then by the tie-break columns."""
    return df.orderBy(F.col(total).desc_nulls_last(), *tie_break)


def count_distinct_ci(df: DataFrame, name: str, out: str) -> DataFrame:
    """Number of distinct non-NULL values of ``name``, equal ignoring case and accents."""
    spellings = df.select(name).filter(F.col(name).isNotNull()).distinct()
    return spellings.agg(F.count_distinct(ci(name)).cast("long").alias(out))


def value_range(df: DataFrame, name: str, low: str, high: str) -> DataFrame:
    """One row: smallest and largest non-NULL value (NULLs when there is none)."""
    return df.agg(F.min(name).alias(low), F.max(name).alias(high))


def max_number_and_text(df: DataFrame, number: str, text: str, out_number: str, out_text: str) -> DataFrame:
    """One row: the largest ``number`` and the largest ``text`` compared as text.

    Text compares ignoring case and accents; among spellings equal to the
    maximum, the smallest in binary order is returned.  The second pass reads
    only the spellings equal to the maximum, joined against a one-row table.
    """
    top = df.agg(F.max(number).alias(out_number), F.max(ci(text)).alias("_top"))
    spellings = df.select(text).filter(F.col(text).isNotNull()).distinct()
    return (
        spellings.join(F.broadcast(top), ci(spellings[text]) == top["_top"], "right")
        .groupBy()
        .agg(F.max(out_number).alias(out_number), F.min(text).alias(out_text))
    )
