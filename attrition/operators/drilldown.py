"""Summaries that need more than one grouping: subtotals, rounds of events, gapless months, column profiles.

Each starts with a hash aggregate that leaves one row per combination of keys (a company's day,
an industry's month), so what follows works on rows whose number is bounded by the calendar or
by distinct values, however many events one company has.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.numbers import number_equals
from attrition.functions.text import ci, is_string, trim_spaces

EVENTS, TOTAL = "events", "total_laid_off_sum"


def labels(df: DataFrame, name: str) -> DataFrame:
    """(``key``, ``label``): each value of ``name`` ignoring case and accents, with its smallest spelling."""
    return df.select(name).filter(F.col(name).isNotNull()).distinct().groupBy(ci(name).alias("key")).agg(F.min(name).alias("label"))


def labelled(df: DataFrame, key: str, names: DataFrame, out: str) -> DataFrame:
    """``df`` with the label of ``key`` as ``out`` (NULL for a NULL key) in its place."""
    joined = df.join(names, df[key] == names["key"], "left")
    return joined.select(*[names["label"].alias(out) if c == key else df[c] for c in df.columns])


def subtotals(clean: DataFrame, text: list[str], date: str = "date", counted: str = "company", measure: str = "total_laid_off") -> DataFrame:
    """Events, distinct ``counted`` values and summed ``measure`` for every subset of the ``text`` columns and the year.

    ``level`` names the subset.  Columns outside it are NULL; inside it NULL is a value.  The
    empty subset always has one row.  Distinct values are counted by grouping on them first, so no
    group's values ever meet in one task.
    """
    names = [*text, "year"]
    base = clean.groupBy(*[ci(c).alias(c) for c in text], F.year(date).alias("year"), ci(counted).alias("_counted")).agg(
        F.count(F.lit(1)).alias("_events"), F.sum(measure).alias("_total")
    )
    subsets = [s for n in range(len(names) + 1) for s in combinations(names, n)]
    # Each row stands for itself in every subset, with the other columns blanked.
    blank = {c: F.lit(None).cast(base.schema[c].dataType) for c in names}
    levels = F.array(*[F.struct(F.lit(",".join(s)).alias("level"), *[(F.col(c) if c in s else blank[c]).alias(c) for c in names]) for s in subsets])
    # With a value's rows together, it is counted once per group without moving any row again for any subset.
    spread = base.repartition("_counted").select(F.inline(levels), "_counted", "_events", "_total")
    per_value = spread.groupBy("level", *names, "_counted").agg(F.sum("_events").alias("_events"), F.sum("_total").alias("_total"))
    none = clean.sparkSession.range(1).select(F.lit("").alias("level"), *[blank[c].alias(c) for c in names], F.lit(None).cast("string").alias("_counted"), F.lit(0).cast("long").alias("_events"), F.lit(None).cast("long").alias("_total"))
    found = per_value.unionByName(none).groupBy("level", *names).agg(
        F.sum("_events").cast("long").alias(EVENTS), F.count("_counted").alias("companies"), F.sum("_total").cast("long").alias(TOTAL)
    )
    for c in text:
        found = labelled(found, c, labels(clean, c), c)
    return found


def rounds(clean: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each company's events in rounds: one begins more than ``gap_days`` days after the company's last event.

    A company's window holds one row per day with events.
    """
    dated = clean.filter(F.col("company").isNotNull() & F.col("date").isNotNull())
    full = F.coalesce(number_equals("percentage_laid_off", 1), F.lit(False)).cast("int")
    days = dated.groupBy(ci("company").alias("company"), "date").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_laid_off").alias("_total"), F.max(full).alias("_full"))
    order = Window.partitionBy("company").orderBy("date")
    before = F.datediff("date", F.lag("date").over(order))
    numbered = days.withColumn("_first", (before.isNull() | (before > gap_days)).cast("int")).withColumn("round_no", F.sum("_first").over(order).cast("int"))
    found = numbered.groupBy("company", "round_no").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_n").cast("long").alias(EVENTS),
        F.sum("_total").cast("long").alias(TOTAL),
        (F.max("_full") == 1).alias("full_layoff"),
    )
    since = F.datediff("first_date", F.lag("last_date").over(Window.partitionBy("company").orderBy("round_no")))
    out = found.select("company", "round_no", "first_date", "last_date", EVENTS, TOTAL, since.alias("days_since_previous"), "full_layoff")
    return labelled(out, "company", labels(dated, "company"), "company")


def month_trend(clean: DataFrame, group: str) -> DataFrame:
    """Every month of the whole span for every ``group``, beside the year before and a three-month mean.

    The span is two dates; months are filled in per group, so groups never meet.
    """
    dated = clean.filter(F.col("date").isNotNull())
    month = F.trunc("date", "month")
    found = dated.groupBy(ci(group).alias(group), month.alias("_month")).agg(F.count(F.lit(1)).alias(EVENTS), F.sum("total_laid_off").alias(TOTAL))
    low, high = dated.agg(F.min(month), F.max(month)).first()
    span = F.sequence(F.lit(low).cast("date"), F.lit(high).cast("date"), F.expr("interval 1 month"))
    zero = F.lit(0).cast("long")
    gaps = found.select(group).distinct().select(group, F.explode(span).alias("_month"), zero.alias(EVENTS), zero.alias(TOTAL))
    filled = found.unionByName(gaps).groupBy(group, "_month").agg(F.sum(EVENTS).alias(EVENTS), F.sum(TOTAL).alias(TOTAL))
    order = Window.partitionBy(group).orderBy("_month")
    mean = F.when(F.row_number().over(order) > 2, F.avg(TOTAL).over(order.rowsBetween(-2, 0)))
    out = filled.select(group, F.date_format("_month", "yyyy-MM").alias("month"), EVENTS, TOTAL, F.lag(TOTAL, 12).over(order).alias("year_earlier"), mean.alias("three_month_mean"))
    return labelled(out, group, labels(dated, group), group)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: missing, blank and distinct values, and the commonest one.

    A single pass turns the columns into (column, value) counts, which map tasks combine; all else
    is read from those.
    """
    texts = [i for i, c in enumerate(df.columns, 1) if is_string(df, c)]
    cells = F.array(*[F.struct(F.lit(i).alias("column_no"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(df.columns, 1)])
    counts = df.select(F.inline(cells)).groupBy("column_no", "value").agg(F.count(F.lit(1)).alias("_n"))
    is_text = F.col("column_no").isin(texts) if texts else F.lit(False)
    folded = F.when(is_text, ci(trim_spaces("value"))).otherwise(F.col("value"))

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")

    there = F.col("value").isNotNull()
    per_fold = counts.groupBy("column_no", folded.alias("_fold")).agg(
        F.sum("_n").alias("rows"), rows(F.col("value").isNull()).alias("nulls"), rows(is_text & (trim_spaces("value") == "")).alias("blanks"),
        F.count("value").alias("distinct_values"), F.min(F.when(there, F.struct((-F.col("_n")).alias("n"), "value"))).alias("_top"),
    )
    stats = per_fold.groupBy("column_no").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")], F.count("_fold").alias("distinct_folded"), F.min("_top").alias("_top")
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(df.columns, 1)], "no int, column_name string")
    number = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
    return names.join(stats, names["no"] == stats["column_no"], "left").select(
        F.col("no").alias("column_no"), "column_name", *[number(c) for c in ("rows", "nulls", "blanks", "distinct_values", "distinct_folded")],
        F.col("_top.value").alias("top_value"), F.coalesce(-F.col("_top.n"), F.lit(0)).cast("long").alias("top_count"),
    )


def missing_from_other(left: DataFrame, right: DataFrame, text: list[str], other: list[str]) -> DataFrame:
    """Rows of ``left`` whose keys no row of ``right`` has; text ignores case and accents, NULL equals NULL.

    The other side is reduced to its distinct keys first.  A key is text that is never NULL, so
    the shuffle that finds the distinct keys also serves the join.  ``other`` names dates or whole numbers.
    """
    found = {f"_{c}": (ci(c) if c in text else F.col(c).cast("string")) for c in (*text, *other)}
    found = {name: F.coalesce(F.concat(F.lit("="), key), F.lit("")) for name, key in found.items()}
    keys = right.select(*[key.alias(name) for name, key in found.items()]).distinct()
    same = F.lit(True)
    for name, key in found.items():
        same = same & (key == F.col(name))
    return left.join(keys, same, "left_anti")
