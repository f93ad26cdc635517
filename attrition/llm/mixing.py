"""Mixing sources to target weights by a splitting tree over exact quotas.

A source's documents are permuted by a seeded hash and cut into blocks.  Its target number
of words is met by whole blocks, taken once or twice, and by a first part of one more.  The
blocks are then dealt to output shards: a tree halves the shards again and again, and at
each node a multivariate hypergeometric draw settles how many of every source's blocks go
left.  Every block goes to exactly one shard, and every shard's mix is a fair draw.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.samples import unit_hash

BLOCKS_PER_SHARD = 8
"""Blocks of a source for each output shard, so that every shard can get its share."""

BUCKET_ROWS = 20_000
"""Documents in one running sum, on average; a block holds as many buckets as it needs."""

MOST_REPEATS = 2
"""How often the mix takes a document at most."""


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float) -> list[float]:
    """Share ``total`` by weight; no source gives more than ``MOST_REPEATS`` times its size, and
    what it cannot give is shared again by weight among the others."""
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        share = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] > MOST_REPEATS * sizes[i]]
        for i in full or open_:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else share * weights[i]
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas[s]`` blocks of each source to shards: an array of shards by sources.

    Column sums equal the quotas, and shards get equal numbers of blocks, give or take one.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def mix_sources(
    docs: DataFrame, weights: Sequence[float], growth: float = 1.5, shards: int = 16, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", size_col: str = "size"
) -> DataFrame:
    """All rows and columns of ``docs`` with ``source_size``, ``target`` and ``places``.

    ``places`` has an entry (``part``, ``position``) for each time the mix takes the document:
    its output shard and a random number that orders the shard.  It is empty for a document
    that the mix leaves out, and never longer than ``MOST_REPEATS``.

    ``size_col`` holds the words of a document.  Sources, in code-point order and NULL last,
    take ``weights`` in turn; the mix has ``growth`` times the words of ``docs``, and each
    source's part of it misses its target by half a document at most.  The driver holds the
    size of each source's blocks and nothing per document.  The same input and seed give
    the same mix.  Existing columns of the added names are replaced.
    """
    kept, spark = docs.drop("source_size", "target", "places"), docs.sparkSession
    blocks = shards * BLOCKS_PER_SHARD
    buckets = docs.count() // (blocks * BUCKET_ROWS) + 1
    label = F.coalesce(F.concat(F.lit("0"), F.col(f"`{source_col}`").cast("string")), F.lit("1"))
    rows = kept.select(
        F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"),
        label.alias("label"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        unit_hash(id_col, F.col(text_col), seed=seed).alias("order"),
    ).withColumn("bucket", F.floor(F.col("order") * blocks * buckets))
    block = F.expr(f"cast(bucket div {buckets} as int)")

    filled = rows.groupBy("label", "bucket").agg(F.sum("size").alias("filled"))
    sizes: dict[str, np.ndarray] = {}
    for x in filled.groupBy("label", block.alias("block")).agg(F.sum("filled").alias("filled")).collect():
        sizes.setdefault(x.label, np.zeros(blocks, dtype=np.int64))[x.block] = x.filled
    labels = sorted(sizes, key=str.encode)
    totals = [int(sizes[x].sum()) for x in labels]
    targets = target_sizes(totals, [weights[i % len(weights)] for i in range(len(labels))], growth * sum(totals))

    # The blocks each source gives, once for every pass over it, and the shards they go to.
    draws = []
    for x, total, target in zip(labels, totals, targets, strict=True):
        whole, rest = divmod(target, total) if total else (0, 0)
        begins = np.cumsum(sizes[x]) - sizes[x]
        draws.append([(b, copy) for copy in range(MOST_REPEATS) for b in range(blocks) if copy < whole or (copy == whole and begins[b] <= rest)])
    rng = np.random.default_rng(seed)
    dealt = split_quotas(np.array([len(x) for x in draws], dtype=np.int64), shards, rng)
    plan = []
    for i, x in enumerate(labels):
        parts: dict[int, dict[int, int]] = {b: {} for b in range(blocks)}
        for d, part in zip(rng.permutation(len(draws[i])), np.repeat(np.arange(shards), dealt[:, i]), strict=True):
            b, copy = draws[i][d]
            parts[b][copy] = int(part)
        plan += [(x, b, [parts[b][c] for c in sorted(parts[b])], totals[i], targets[i]) for b in range(blocks)]
    planned = spark.createDataFrame(plan, "label string, block int, parts array<int>, source_size long, target double")

    # A document is taken again while its middle lies before the words that are still wanted.
    before = F.sum("filled").over(Window.partitionBy("label").orderBy("bucket")) - F.col("filled")
    begins = filled.select("label", "bucket", before.alias("before"), block.alias("block")).join(planned, ["label", "block"])
    running = F.sum("size").over(Window.partitionBy("label", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("before") + F.col("running") - F.col("size") / 2
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    times = whole + F.when(middle <= F.col("target") - whole * F.col("source_size"), 1).otherwise(0)
    taken = F.slice("parts", F.lit(1), F.least(times, F.lit(MOST_REPEATS)).cast("int"))
    place = F.transform(taken, lambda part, copy: F.struct(part.alias("part"), unit_hash("order", copy, seed=seed + 1).alias("position")))
    return rows.withColumn("running", running).join(begins, ["label", "bucket"]).select("row.*", "source_size", "target", place.alias("places"))
