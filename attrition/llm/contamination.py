"""Benchmark passages in training documents, found by exact word windows.

Every window of the benchmark is looked up by one of its words, its *anchor*: the longest,
which is rarely a common one.  The windows form a hash table that each task holds; a
document word that is an anchor leads to the few windows it can belong to, and the words
around it are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_WINDOWS = 1_000_000
"""Benchmark windows up to which every task gets the whole table; those of a larger benchmark are joined by hash."""

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Runs of a-z, digits and non-ASCII characters, once A-Z are in lower case; none for NULL."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _BETWEEN), "")


def benchmark_windows(benchmark: DataFrame, size: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows: ``anchor``, ``place`` of the anchor in the window, ``window`` and its ``items``.

    An item with fewer than ``size`` words is one window; an item without words has none.
    """
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    longest = F.array_max(F.transform("window", F.char_length))
    anchor = F.filter("window", lambda w: F.char_length(w) == longest)[0]
    return (
        windows.groupBy("window")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .withColumn("anchor", anchor)
        .withColumn("place", (F.array_position("window", F.col("anchor")) - 1).cast("int"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the places (from 0) of all words inside an occurrence of a benchmark
    window, ``items`` the ids, as strings, of the items with such windows.  A NULL or empty
    text has no words; NULL item ids are left out of ``items``; ids may be NULL or repeat;
    other columns are ignored.
    """
    windows = benchmark_windows(benchmark, size, item_col)
    if windows.count() > BROADCAST_WINDOWS:
        return _find_by_shuffle(docs, windows, size, id_col, text_col)
    end = docs.sparkSession.range(1).select(  # matches the mark after each text, so that every document keeps a row
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"), F.lit("").alias("anchor"), F.lit(0).alias("place")
    )
    table = F.broadcast(windows.unionByName(end))
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), normalised_words(F.col(text_col)).alias("words"))
    scanned = words.select("row", "id", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "anchor"))
    start = F.col("at") - F.col("place")
    same = (F.size("window") == 0) | ((start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")))
    hit = F.when(F.size("window") > 0, F.struct(start.alias("start"), F.size("window").alias("n"), "items"))
    return (
        scanned.join(table, "anchor")
        .filter(same)
        .select("row", "id", F.size("words").alias("n_words"), hit.alias("hit"))
        .groupBy("row", "id", "n_words")
        .agg(F.collect_list("hit").alias("found"))
        .select(F.col("id").alias(id_col), "n_words", *_summary())
    )


def _summary() -> list[Column]:
    """``hits`` and ``items`` from ``found``, a list of (start, n, items)."""
    places = F.transform("found", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1))
    return [F.array_sort(F.array_distinct(F.flatten(places))).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.col("found.items")))).alias("items")]


def _find_by_shuffle(docs: DataFrame, windows: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """The same for a benchmark that no task can hold: only hashes of windows meet, and hits return to their texts."""
    named = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), normalised_words(F.col(text_col)).alias("words"))
    lengths = F.array(*[F.lit(n) for n in range(1, size + 1)])  # an item with fewer words is a shorter window

    def digests(words: Column) -> list[Column]:
        return [F.xxhash64(words).alias("a"), F.xxhash64(F.lit(1), words).alias("b")]

    placed = named.select("row", "words", F.explode(lengths).alias("n")).filter(F.size("words") >= F.col("n"))
    placed = placed.select("row", "words", "n", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("n"))).alias("start"))
    placed = placed.select("row", "start", "n", *digests(F.slice("words", F.col("start") + 1, F.col("n"))))
    hits = placed.join(windows.select(*digests(F.col("window")), "items"), ["a", "b"]).select("row", F.struct("start", "n", "items").alias("hit"))
    found = hits.groupBy("row").agg(F.collect_set("hit").alias("found"))
    none = F.array().cast(found.schema["found"].dataType)
    joined = named.select("row", "id", F.size("words").alias("n_words")).join(found, "row", "left").withColumn("found", F.coalesce("found", none))
    return joined.select(F.col("id").alias(id_col), "n_words", *_summary())
