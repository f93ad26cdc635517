"""Column clean-up operators: each returns a new DataFrame and never changes its input.

All operators keep every column they do not touch, in place, so they chain
with ``DataFrame.transform`` and can carry bookkeeping columns along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.dates import MDY_FORMAT, iso_text, names_no_day, require_mdy
from attrition.functions.packing import repartition_packed
from attrition.functions.text import (
    blank_to_null as blank_expr,
)
from attrition.functions.text import (
    ci,
    starts_with_ci,
    strip_trailing,
    trim_spaces,
)


def _replace(df: DataFrame, name: str, expr) -> DataFrame:
    """Replace column ``name`` by ``expr``, keeping its position."""
    return df.withColumn(name, expr)


def trim_column(df: DataFrame, name: str) -> DataFrame:
    """Remove leading and trailing U+0020 spaces from ``name``; other characters stay."""
    return _replace(df, name, trim_spaces(name))


def canonicalize_prefix(df: DataFrame, name: str, prefix: str, label: str) -> DataFrame:
    """Replace every value of ``name`` starting with ``prefix`` (ignoring case and accents) by ``label``."""
    return _replace(df, name, F.when(starts_with_ci(name, prefix), F.lit(label)).otherwise(F.col(name)))


def strip_trailing_where(df: DataFrame, name: str, char: str, prefix: str | None = None) -> DataFrame:
    """Remove every trailing ``char`` from ``name``, only where it starts with ``prefix`` if given."""
    stripped = strip_trailing(name, char)
    if prefix is None:
        return _replace(df, name, stripped)
    return _replace(df, name, F.when(starts_with_ci(name, prefix), stripped).otherwise(F.col(name)))


def normalize_date_text(df: DataFrame, name: str) -> DataFrame:
    """Rewrite month/day/year text as ISO 'yyyy-MM-dd' text; other non-NULL text fails the job."""
    return _replace(df, name, iso_text(require_mdy(name)))


def retype_date(df: DataFrame, name: str) -> DataFrame:
    """Turn ISO date text into a date column at the same position; bad text fails the job."""
    text = F.col(name)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    checked = F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not ISO date text: '"), text, F.lit("'"))).cast("date")
    )
    return _replace(df, name, checked)


def require_dates(df: DataFrame, name: str) -> DataFrame:
    """All rows of ``df``, failing the job if any holds text in ``name`` that is not month/day/year.

    The check is a filter that Spark takes for nondeterministic, so later filters stay above it and
    the column stays in the plan: a report that drops the column or the row still fails.
    """
    error = F.raise_error(F.concat(F.lit("date text is not month/day/year: '"), F.col(name), F.lit("'")))
    return df.filter(F.when(names_no_day(name), error.cast("boolean")).otherwise(F.spark_partition_id() >= 0))


def parse_dates(df: DataFrame, name: str) -> DataFrame:
    """Both date steps at once: month/day/year text straight to a date column, every row checked."""
    return _replace(require_dates(df, name), name, F.try_to_date(F.col(name), MDY_FORMAT))


def blank_to_null(df: DataFrame, name: str) -> DataFrame:
    """Empty text in ``name`` becomes NULL; ' ' and other text stay."""
    return _replace(df, name, blank_expr(name))


def fill_from_peers(df: DataFrame, key: str, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Fill NULL ``name`` from rows whose ``key`` is equal ignoring case and accents.

    The donor is the smallest non-NULL value in binary order among the key's
    rows.  A NULL key matches nothing, and a key with no donor stays NULL.
    Rows and present values are never changed or dropped.

    Donors are found in two aggregations: distinct (key, value) pairs by hash,
    then the smallest value per key over those pairs only.  Only rows that
    need a value go through the join; with adaptive execution the donor table
    is broadcast when its measured size is small, and otherwise the join is a
    sort-merge join whose skewed partitions (one company holding much of the
    table) are split.  Rows that have a value stay in their partitions; with
    ``within``, the others are brought together again by those columns.
    """
    pairs = df.filter(F.col(key).isNotNull() & F.col(name).isNotNull()).select(key, name).distinct()
    donors = pairs.groupBy(ci(key).alias("_donor_key")).agg(F.min(name).alias("_donor"))
    have = df.filter(F.col(name).isNotNull())
    need = df.filter(F.col(name).isNull())
    filled = need.join(donors, ci(need[key]) == donors["_donor_key"], "left").select(
        *[F.coalesce(F.col("_donor"), need[name]).alias(name) if c == name else need[c] for c in df.columns]
    )
    return have.unionByName(repartition_packed(filled, *within) if within else filled)


def drop_all_null(df: DataFrame, names: list[str]) -> DataFrame:
    """Delete rows where every listed column is NULL; rows with any value stay."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNull()
    return df.filter(~cond)


def patch_where(df: DataFrame, match: str, prefix: str, target: str, value: str) -> DataFrame:
    """Set ``target`` to ``value`` where ``match`` starts with ``prefix``, overwriting any value."""
    return _replace(df, target, F.when(starts_with_ci(match, prefix), F.lit(value)).otherwise(F.col(target)))
