"""Company name resolution: cluster spellings that name one company.

Two spellings are linked when they share a key:

* their *core*: the name folded (case and accents), punctuation and every
  kind of space collapsed to one space, trailing legal-form words removed,
  so 'Acme, Inc.', 'ACME Inc' and 'Acmé' share 'acme';
* for cores of at least ``fuzzy_length`` characters, one of their
  one-character deletions, so cores one typo apart ('qorvanta', 'qorvant a',
  'qorvamta') share a key.

A name without a letter or digit has itself, folded, as its core and links
through nothing else.

Clusters are the connected components of the graph of distinct cores and
shared keys, found by repeated linking until stable.  Keys that only one core
has are dropped first; most cores then have none left and are done.  In each
round every key takes the smallest label among its cores, every core the
smallest among its keys, and every label is replaced by its own label, which
halves long chains.  A key shared by very many cores is reduced map-side, and
no pairs are ever formed.  Labels are stored after every round, so the plan
stays short however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.text import ci
from attrition.session import materialize

# Legal-form words dropped from the end of a name before comparing.
LEGAL_FORMS = (
    "inc", "incorporated", "corp", "corporation", "co", "company", "ltd", "limited", "llc", "llp",
    "plc", "gmbh", "ag", "sa", "sas", "srl", "spa", "bv", "nv", "ab", "as", "oy", "pty",
)

# Shortest core that by default also links by one-character deletions; in shorter ones a letter tells names apart.
FUZZY_LENGTH = 6


def name_core(c: Column | str) -> Column:
    """Folded name without punctuation, with single spaces and no trailing legal-form words.

    A name of punctuation or spaces alone stays as it is.
    """
    text = F.regexp_replace(ci(c), r"[^\p{L}\p{N}]+", " ")
    text = F.trim(text)
    forms = "|".join(LEGAL_FORMS)
    return F.when(F.length(text) > 0, F.trim(F.regexp_replace(text, rf"( ({forms}))+$", ""))).otherwise(ci(c))


def link_keys(core: Column) -> Column:
    """The core and its one-character deletions: two cores one typo apart share one of them."""
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(core)),
        lambda i: F.concat(F.substr(core, F.lit(1), i - 1), F.substr(core, i + 1)),
    )
    return F.array_distinct(F.concat(F.array(core), deletions))


def link_cores(cores: DataFrame, fuzzy_length: int) -> DataFrame:
    """``core`` and ``label`` of every core that shares a key with another; equal labels, one cluster."""
    fuzzy = cores.filter((F.length("core") >= fuzzy_length) & F.col("core").rlike(r"[\p{L}\p{N}]"))
    keys = fuzzy.select("core", F.explode(link_keys(F.col("core"))).alias("key"))
    # Only cores one character longer than a key, or equal to it, have it: a window over a key stays small.
    alike = Window.partitionBy("key")
    shared = keys.withColumn("_shared", F.min("core").over(alike) != F.max("core").over(alike)).filter("_shared")
    edges = materialize(shared.select("key", "core"), "name_links")
    labels = materialize(edges.select("core", F.col("core").alias("label")).distinct(), "name_labels")
    while True:
        per_key = edges.join(labels, "core").groupBy("key").agg(F.min("label").alias("label"))
        lower = edges.join(per_key, "key").groupBy("core").agg(F.min("label").alias("label"))
        jump = lower.select(F.col("core").alias("label"), F.col("label").alias("_next"))
        new = materialize(lower.join(jump, "label").select("core", F.col("_next").alias("label")), "name_labels")
        changed = new.join(labels.withColumnRenamed("label", "_old"), "core").filter("label != _old")
        if changed.isEmpty():
            return new
        labels = new


def resolve_names(df: DataFrame, name: str = "company", fuzzy_length: int = FUZZY_LENGTH) -> DataFrame:
    """One row per distinct non-NULL spelling, with the cluster it belongs to.

    Columns: spelling, rows (rows carrying it), cluster (the cluster's most
    frequent spelling), cluster_spellings, cluster_rows, core.  Cores shorter
    than ``fuzzy_length`` only link when equal.
    """
    spellings = df.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    cored = materialize(spellings.withColumn("core", name_core("spelling")), "name_cores")
    labels = link_cores(cored.select("core").distinct(), fuzzy_length)
    clusters = cored.join(labels, "core", "left").withColumn("label", F.coalesce("label", "core"))
    # The cluster is named by its most frequent spelling, the smallest in binary order on ties.
    per_cluster = clusters.groupBy("label").agg(
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("spelling").alias("s")))["s"].alias("cluster"),
        F.count(F.lit(1)).alias("cluster_spellings"),
        F.sum("rows").alias("cluster_rows"),
    )
    return clusters.join(per_cluster, "label").select(
        "spelling", "rows", "cluster", "cluster_spellings", "cluster_rows", "core"
    )
