"""Proposals for new standardization rules: labels that look like variants of a commoner one.

Labels are compared through shared keys, so no pairs are formed.  Two labels are alike if they
have the same letters and digits, if one letter more or less makes them so, or if one begins with
all of the other.  For each key the commonest label is the target of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.text import ci
from attrition.operators.resolution import FUZZY_LENGTH, link_keys
from attrition.operators.rules import apply_rules
from attrition.session import materialize

REASONS = ("same letters", "one letter apart", "longer form")


def _keyed(labels: DataFrame) -> DataFrame:
    """(label, rows, reason, key, whole): ``whole`` tells whether the key is all of the label's letters."""
    core = F.regexp_replace(ci("label"), r"[^\p{L}\p{N}]+", "")
    cored = labels.withColumn("_core", core).filter(F.length("_core") > 0)
    long = F.length("_core") >= FUZZY_LENGTH
    none = F.array().cast("array<string>")
    starts = F.transform(F.sequence(F.lit(FUZZY_LENGTH), F.greatest(F.length("_core"), F.lit(FUZZY_LENGTH))), lambda n: F.substr("_core", F.lit(1), n))
    keys = F.array(F.array("_core"), F.when(long, link_keys(F.col("_core"))).otherwise(none), F.when(long, starts).otherwise(none))
    spread = cored.select("label", "rows", "_core", F.posexplode(keys).alias("reason", "_keys"))
    return spread.select("label", "rows", "reason", F.explode("_keys").alias("key"), "_core").withColumn("whole", F.col("key") == F.col("_core")).drop("_core")


def suggest_rules(rows: DataFrame, rules: DataFrame, columns: list[str], least_ratio: int = 3) -> DataFrame:
    """Rules in the form of ``rules`` that would merge the labels left after applying them, most rows first.

    Beside the six columns of a rule: ``reason``, ``rows`` (that hold the variant), ``value_rows``
    (that hold the target, at least ``least_ratio`` times as many), and ``also_changes``, the other
    labels that begin with the same prefix and would change too.  NULL and blank labels get no rule.
    """
    cleaned, found = materialize(apply_rules(rows, rules).select(*columns), "ruled_labels"), None
    for column in columns:
        labels = cleaned.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
        keyed = _keyed(labels)
        best = keyed.groupBy("reason", "key").agg(F.max(F.struct("rows", "label")).alias("_to"), F.max("whole").alias("_whole")).filter((F.col("reason") < 2) | F.col("_whole"))
        alike = keyed.join(best, ["reason", "key"]).filter((F.col("label") != F.col("_to.label")) & (F.col("_to.rows") >= least_ratio * F.col("rows")))
        alike = alike.filter((F.col("reason") < 2) | F.col("whole"))
        # One proposal for a label: the plainest reason, then the commonest target.
        chosen = alike.groupBy("label", "rows").agg(F.min(F.struct("reason", (-F.col("_to.rows")).alias("minus"), F.col("_to.label").alias("value"))).alias("_x"))
        prefix = ci("label")
        begins = F.transform(F.sequence(F.lit(1), F.length(prefix) - 1), lambda n: F.substr(prefix, F.lit(1), n))
        others = labels.filter(F.length(prefix) > 1).select(F.col("label").alias("_other"), F.explode(begins).alias("match_prefix"))
        proposed = chosen.select("label", "rows", F.col("_x.reason").alias("reason"), (-F.col("_x.minus")).alias("value_rows"), F.col("_x.value").alias("value"), prefix.alias("match_prefix"))
        touched = proposed.select("match_prefix", "value").distinct().join(others, "match_prefix").filter("_other != value")
        also = touched.groupBy("match_prefix", "value").agg(F.array_sort(F.collect_set("_other")).alias("also_changes"))
        merged = proposed.groupBy("match_prefix", "value", "value_rows").agg(F.min("reason").alias("reason"), F.sum("rows").alias("rows"))
        own = merged.join(also, ["match_prefix", "value"], "left").withColumn("match_column", F.lit(column))
        found = own if found is None else found.unionByName(own)
    last = rules.agg(F.max("rule_id")).first()[0] or 0
    order = Window.orderBy(F.desc("rows"), "match_column", "match_prefix")  # a short list for a person to read
    return found.select(
        (F.lit(last) + F.row_number().over(order)).cast("long").alias("rule_id"), "match_column", "match_prefix", F.col("match_column").alias("target_column"),
        F.lit("set").alias("action"), "value", F.element_at(F.array(*map(F.lit, REASONS)), F.col("reason") + 1).alias("reason"),
        "rows", "value_rows", F.coalesce("also_changes", F.array().cast("array<string>")).alias("also_changes"),
    )
