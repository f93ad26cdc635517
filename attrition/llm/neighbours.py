"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Vectors become binary codes: principal components, turned by a learned rotation so that
signs lose little and bits are balanced.  Each table keys the vectors by a few bits of a
code.  Only short codes travel to the tables.  Vectors that meet there in a near code follow
and are compared in full, so no link is below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.repeats import by_key
from attrition.llm.samples import bounded_sample
from attrition.llm.storage import checkpointed, stored

TRAINING_VECTORS = 10_000
"""Distinct vectors that the rotations are learned on at most."""

ENTRY_VECTORS = 256
"""Keys are so long that a table entry holds about so many vectors."""

LEAST_BITS = 6
"""Keys of small tables have so many bits."""

BUCKET_VECTORS = 1_024
"""Vectors of one table entry that are compared in one step; larger entries are cut into a grid."""

RECALL = 0.99
"""The number of tables is chosen so that pairs just at the threshold meet with this probability."""

MOST_TABLES = 256
"""Where more tables were needed, keys are shorter instead, and more vectors are compared."""

CODE_LONGS = 2
"""Length of the code that decides whether two vectors of an entry are compared in full."""

SLACK = 5
"""Codes are near if they differ in no more bits than pairs at the threshold do, and so many standard deviations."""


@dataclass(frozen=True)
class Quantiser:
    mean: np.ndarray
    rotations: list[np.ndarray]
    bits: int
    """Bits in the key of one table."""
    tables: int
    differing: float
    """Share of bits in which a pair at the threshold differs."""

    @property
    def packed(self) -> int:
        """Keys that one long of a code holds."""
        return _packed(self.bits)

    @property
    def radius(self) -> float:
        """Bits in which near codes differ at most."""
        size = CODE_LONGS * self.packed * self.bits
        return size * self.differing + SLACK * math.sqrt(size * self.differing * (1 - self.differing))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key per vector and table, and more where the code is longer than all tables."""
        if not self.bits:
            return np.zeros((len(vectors), 1), dtype=np.int64)
        codes = [(_fitted(vectors, len(self.mean)) - self.mean) @ r > 0 for r in self.rotations]
        parts = [c[:, i : i + self.bits] for c in codes for i in range(0, c.shape[1] - self.bits + 1, self.bits)]
        weights = 1 << np.arange(self.bits)
        return np.column_stack([p @ weights for p in parts[: max(self.tables, CODE_LONGS * self.packed)]])

    def codes(self, keys: np.ndarray) -> list[np.ndarray]:
        """The first keys of each vector, packed into longs."""
        shifts = np.arange(self.packed) * self.bits
        return [(keys[:, i * self.packed : (i + 1) * self.packed] << shifts).sum(axis=1) if self.bits else keys[:, 0] for i in range(CODE_LONGS)]

    def near(self, codes: list[np.ndarray], at: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs, both ways round, whose codes are near and share no key of a table before ``at``."""
        differing = [np.bitwise_xor.outer(x, x).view(np.uint64) for x in codes]
        near = sum(np.bitwise_count(x) for x in differing) <= self.radius
        np.fill_diagonal(near, False)
        a, b = np.nonzero(near)
        for earlier in range(min(at, CODE_LONGS * self.packed)):
            long, place = divmod(earlier, self.packed)
            new = differing[long][a, b] & np.uint64(((1 << self.bits) - 1) << (place * self.bits)) != 0
            a, b = a[new], b[new]
        return a, b


def _packed(bits: int) -> int:
    return min(8, 63 // bits) if bits else 1


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    n = min(width, vectors.shape[1])
    out[:, :n] = vectors[:, :n]
    return out


def _tables(meet: float) -> int:
    """Tables after which a pair that meets in each with probability ``meet`` has met in one."""
    if meet >= RECALL:
        return 1
    return math.ceil(math.log(1 - RECALL) / math.log1p(-meet)) if meet > 1e-9 else MOST_TABLES + 1


def fit_quantiser(vectors: np.ndarray, total: int, threshold: float, steps: int = 30, seed: int = 0) -> Quantiser:
    """Learn rotations on a sample of ``total`` unit vectors, for pairs whose cosine is at least ``threshold``.

    Keys grow with the logarithm of ``total``, and the number of tables with their length.
    """
    width = vectors.shape[1]
    bits = min(width, max(LEAST_BITS, math.ceil(math.log2(max(total, 1) / ENTRY_VECTORS))))
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    spread = max(float(np.square(centred).sum(axis=1).mean()), 1e-9)  # seen from the mean, angles are wider
    same = 1 - math.acos(min(1.0, max(-1.0, 1 - (1 - threshold) / spread))) / math.pi
    while _tables(same**bits) > MOST_TABLES:
        bits -= 1
    tables = _tables(same**bits)
    _, axes = np.linalg.eigh(centred.T @ centred)
    projected = centred @ axes
    rng = np.random.default_rng(seed)
    rotations = []
    for _ in range(math.ceil(max(tables, CODE_LONGS * _packed(bits)) / (width // bits)) if bits else 0):
        turn, _ = np.linalg.qr(rng.standard_normal((width, width)))
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
            turn = (left @ right).T
        rotations.append(axes @ turn)
    return Quantiser(mean, rotations, bits, tables, 1 - same)


def _unit(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _coded(quantiser: Quantiser):
    """(id, scope, width, vector) -> (id, scope, keys, codes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("width"))
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                keys = quantiser.keys(_unit(part))
                own = keys[:, : quantiser.tables].astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1], own.ravel())
                codes = {f"code_{i}": x for i, x in enumerate(quantiser.codes(keys))}
                yield pa.record_batch({"id": part.column("id"), "scope": part.column("scope"), "keys": lists, **codes})

    return run


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each grid cell that has pairs to compare."""
    for table in by_key(batches, 1 << 22, "cell"):
        cells, apart, chunk = (np.asarray(table.column(x)) for x in ("cell", "apart", "chunk"))
        edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1 and not (apart[a] and (chunk[a:b] == chunk[a]).all()):
                yield table.slice(a, b - a)


def _live(quantiser: Quantiser):
    """Codes by grid cell -> (entry, at, id) of the vectors that have a near code beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cells(batches):
            at, chunk = rows.column("at")[0].as_py(), np.asarray(rows.column("chunk"))
            a, b = quantiser.near([np.asarray(rows.column(f"code_{i}")) for i in range(CODE_LONGS)], at)
            if (chunk != chunk[0]).any():
                a = a[chunk[a] != chunk[b]]
            if len(a):
                yield pa.Table.from_batches(rows.select(["entry", "at", "id"]).take(np.unique(a)).to_batches()).combine_chunks().to_batches()[0]

    return run


def _links(threshold: float):
    """Vectors by grid cell -> (id, links, low), the weight linked and the smallest node of the local component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cells(batches):
            own, weight, chunk = (np.asarray(rows.column(x)) for x in ("id", "n", "chunk"))
            keys = np.asarray(rows.column("keys").combine_chunks().flatten()).reshape(len(own), -1)
            unit = _unit(rows)
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if (chunk != chunk[0]).any():
                linked &= chunk[:, None] != chunk[None, :]
            label = own.copy()
            while True:
                lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (lower == label).all():
                    break
                label = lower
            for earlier in range(rows.column("at")[0].as_py()):  # a pair counts in the first table where it meets
                linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
            count = linked @ weight
            some = np.flatnonzero((count > 0) | (label != own))
            if len(some):
                yield pa.record_batch({"id": own[some], "links": count[some], "low": label[some]})

    return run


def _in_cells(entries: DataFrame) -> DataFrame:
    """Rows of table entries, sorted by grid ``cell``; a crowded entry is cut into chunks, and each pair of chunks is a cell."""
    crowded = entries.groupBy("entry").count().filter(F.col("count") > BUCKET_VECTORS).select("entry", F.ceil(F.col("count") / BUCKET_VECTORS).cast("int").alias("cuts"))
    cuts = F.coalesce("cuts", F.lit(1))
    return (
        entries.join(crowded, "entry", "left")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), cuts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), cuts - 1)))
        .withColumn("apart", F.col("chunk") != F.col("other"))
        .withColumn("cell", F.xxhash64("entry", F.least("chunk", "other"), F.greatest("chunk", "other")))
        .drop("cuts", "other")
    )


def link_embeddings(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and their cosine is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, equal vectors included;
    ``component_id`` is the smallest id reachable by links.  Rows with a NULL label, and
    vectors that are NULL, zero, or hold NULL or non-finite values, link with nothing, and
    neither do vectors of different lengths.  Rows that share an id count each by its own
    vector; a row with a NULL id links with nothing.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<float>")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("vec"),
        F.when(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(good, F.lit(False)), F.struct(F.xxhash64(label_col, vector), F.xxhash64(F.lit(1), label_col, vector))).alias("same"),
        F.col(label_col).alias("label"),
        vector.alias("vector"),
    )
    distinct = checkpointed(
        rows.filter("same is not null")
        .groupBy("same")
        .agg(F.min("vec").cast("long").alias("least"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("width", F.size("vector"))
        .withColumn("scope", F.xxhash64("label", "width"))
        .withColumn("id", F.monotonically_increasing_id())
        .drop("label")
    )
    largest = distinct.groupBy("scope", "width").count().orderBy(F.desc("count"), "scope").first()
    if not largest:
        return rows.select(F.col("vec").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("vec").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    sample = bounded_sample(distinct.filter(F.col("width") == largest["width"]), TRAINING_VECTORS, "same").select("vector").toArrow()
    quantiser = fit_quantiser(_unit(sample), largest["count"], threshold)

    codes = [f"code_{i}" for i in range(CODE_LONGS)]
    coded = stored(distinct.select("id", "scope", "width", "vector").mapInArrow(_coded(quantiser), f"id long, scope long, keys array<int>, {', '.join(f'{x} long' for x in codes)}"))
    entries = coded.select("id", *codes, "scope", F.posexplode("keys").alias("at", "key")).withColumn("entry", F.xxhash64("scope", "at", "key")).drop("scope", "key")
    met = _in_cells(entries).repartition("cell").sortWithinPartitions("cell")
    live = stored(met.mapInArrow(_live(quantiser), "entry long, at int, id long").distinct())
    asked = live.select("id").distinct()
    vectors = distinct.select("id", "n", "vector").join(asked, "id").join(coded.select("id", "keys"), "id")
    compared = _in_cells(live).join(vectors, "id").repartition("cell").sortWithinPartitions("cell")
    found = checkpointed(compared.mapInArrow(_links(threshold), "id long, links long, low long"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    names = components.join(distinct, "id").groupBy("component").agg(F.min("least").alias("name"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    settled = (
        distinct.select("same", "id", "n", "least")
        .join(links, "id", "left")
        .join(components.join(names, "component").select("id", "name"), "id", "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("name", "least").alias("component"))
    )
    component = F.coalesce("component", F.col("vec").cast("long"))
    return rows.select("vec", "same").join(settled, "same", "left").select(
        F.col("vec").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec") == component, F.lit(True)).alias("kept")
    )
