"""Follow-ups on clean events: waits between rounds, reports of one event merged, near matches of missing events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.numbers import as_number
from attrition.functions.text import ci


def waits_between_rounds(rounds: DataFrame) -> DataFrame:
    """Share of companies still without a further round, by days since a round of each number.

    ``rounds`` has ``company``, ``round_no``, ``first_date``, ``last_date`` and ``full_layoff``.
    A company without a next round waits until the latest date of all rounds and counts as at
    risk that long (the Kaplan-Meier estimate).  A round that closed the company starts no wait.
    Windows hold one company's rounds, then one row per length of a wait, so the calendar bounds them.
    """
    latest = rounds.agg(F.max("last_date")).first()[0]
    following = F.lead("first_date").over(Window.partitionBy("company").orderBy("round_no"))
    waits = rounds.withColumn("_next", following).filter(~F.col("full_layoff"))
    until = F.coalesce("_next", F.lit(latest).cast("date"))
    lengths = waits.groupBy("round_no", F.datediff(until, "last_date").alias("days")).agg(F.count(F.lit(1)).alias("_waits"), F.count("_next").alias("next_rounds"))
    longest_first = Window.partitionBy("round_no").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("round_no").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("_waits").over(longest_first))
    share = F.product(1 - F.col("next_rounds") / F.col("at_risk")).over(shortest_first)
    return at_risk.withColumn("share_waiting", share).filter("next_rounds > 0").select("round_no", "days", "at_risk", "next_rounds", "share_waiting")


def merge_reports(clean: DataFrame) -> DataFrame:
    """Reports of one company, location and day as one row, unless their measures contradict each other.

    Text agrees ignoring case and accents.  A merged row takes the smallest value of each column
    and counts its ``reports``.  Rows of a contradicting group stay as they are with ``conflict``
    true; rows without company or date stay as they are, too.
    """
    keys = {"_company": ci("company"), "_location": ci("location"), "_date": F.col("date")}
    known = F.col("company").isNotNull() & F.col("date").isNotNull()
    share = F.coalesce((as_number("percentage_laid_off") + F.lit(0.0)).cast("string"), ci("percentage_laid_off"))
    # One shuffle by a hash of the keys serves both the window that judges a group and its merging.
    near = clean.filter(known).withColumn("_near", F.hash(*keys.values())).repartition("_near")
    group = Window.partitionBy("_near", *keys)
    differs = [F.coalesce(F.min(c).over(group) != F.max(c).over(group), F.lit(False)) for c in (F.col("total_laid_off"), share)]
    judged = near.select("*", *[k.alias(name) for name, k in keys.items()]).withColumn("conflict", differs[0] | differs[1])
    merged = judged.filter(~F.col("conflict")).groupBy("_near", *keys).agg(*[F.min(c).alias(c) for c in clean.columns], F.count(F.lit(1)).alias("reports"))
    one = F.lit(1).cast("long").alias("reports")
    contradicting = judged.filter("conflict").select(*clean.columns, one, "conflict")
    alone = clean.filter(~known).select("*", one, F.lit(False).alias("conflict"))
    return merged.select(*clean.columns, "reports", F.lit(False).alias("conflict")).unionByName(contradicting).unionByName(alone)


def nearest_events(missing: DataFrame, others: DataFrame, max_days: int = 7) -> DataFrame:
    """``missing`` with the nearest event of the same company among ``others``, at most ``max_days`` days away.

    Of equally near events one at the same location wins, then the earlier one, then the smallest
    location (NULL first).  Adds ``matched_date``, ``matched_location`` and ``days_apart``, NULL
    where nothing is near.  Both sides meet in one shuffle by company and stretch of the calendar, so
    a large company spreads over tasks.  There each event takes the last one before it and the first
    one after it, anywhere and at its location, so no pairs are formed.
    """
    names = missing.columns
    known = F.col("company").isNotNull() & F.col("date").isNotNull()

    def stretch(days: int) -> Column:
        return F.floor((F.unix_date("date") + days) / (20 * max_days + 1))

    asked = missing.filter(known).select("*", stretch(0).alias("_stretch"), F.lit(True).alias("_asked"))
    near = F.explode(F.sequence(stretch(-max_days), stretch(max_days))).alias("_stretch")
    found = others.filter(known).select("company", "location", "date", near, F.lit(False).alias("_asked"))
    rows = asked.unionByName(found, allowMissingColumns=True).withColumn("_near", F.hash(ci("company"), "_stretch")).repartition("_near")

    place = F.struct(F.col("location").isNotNull().alias("known"), "location")
    rows = rows.withColumn("_event", F.when(~F.col("_asked"), F.struct("date", place.alias("place"))))
    company = ["_near", ci("company"), "_stretch"]
    options = []
    for elsewhere, group in ((True, company), (False, [*company, ci("location")])):
        for day in (F.asc("date"), F.desc("date")):
            # The smallest location of a day comes last, just before the events that ask.
            order = Window.partitionBy(*group).orderBy(day, "_asked", F.desc("_event")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            name = f"_option{len(options)}"
            rows = rows.withColumn(name, F.last("_event", ignorenulls=True).over(order))
            days = F.abs(F.datediff(F.col(name)["date"], "date"))
            option = F.struct(days.alias("days"), F.lit(elsewhere).alias("elsewhere"), F.col(name)["date"].alias("date"), F.col(name)["place"].alias("place"))
            options.append(F.when(days <= max_days, option))
    best = rows.filter("_asked").withColumn("_best", F.array_min(F.array(*options)))
    matched = best.select(*names, F.col("_best.date").alias("matched_date"), F.col("_best.place.location").alias("matched_location"), F.col("_best.days").alias("days_apart"))
    return matched.unionByName(missing.filter(~known), allowMissingColumns=True)
