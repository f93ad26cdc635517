"""Exact Jaccard similarity join on word shingles, by vertical partitioning.

All shingles have one global order, rare ones first.  Two sets that are similar enough
must share a shingle among the first few of both, so only these *prefixes* are matched.
Pairs whose bit marks differ too much for similar sets are dropped at once.  For those
that remain, the order is cut into fragments: each fragment counts its part
of the overlap on its own, and the parts are summed per pair.

Documents with equal sets are one node.  Large groups of near copies are not expanded into
pairs: every member is first compared with one hub per shingle, and only members that no
link has joined yet are then compared with the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm import sequences as sq
from attrition.llm.components import connected_components
from attrition.llm.storage import stored

FRAGMENTS = 16
"""Parts of the global order that count overlaps separately."""

COUNT_BITS = 22
"""Shingles are counted by so many leading bits of their hash.  The counts only order the shingles, so any number is exact."""

_BLOCK = 1 << 12
_MARK_LONGS = 4


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted hashes of its distinct shingles); a text with fewer words is one shingle, one without words has none."""
    for block in sq.blocks(texts):
        found = sq.words(block, lower=True)
        counts = np.diff(found.offsets)
        starts = np.arange(len(found.hashes))
        ends = np.minimum(starts + words, np.repeat(found.offsets[1:], counts))
        hashes = sq.run_hashes(found.hashes, starts, ends)
        for i, (at, n) in enumerate(zip(found.offsets.tolist(), counts.tolist(), strict=False)):
            yield block.first + i, np.unique(hashes[at : at + max(min(n, 1), n - words + 1)])


def _node(shingles: np.ndarray) -> int:
    """A set's identity: a hash of all its shingles."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _mark(shingles: np.ndarray) -> list[int]:
    """256 bits, each the parity of the shingles that fall on it: two sets differ in at least as many shingles as bits."""
    bits = 64 * _MARK_LONGS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _counts(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(text) -> (block, n): how many shingles fall on each slot of a block, as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int32)
        for batch in batches:
            for _, shingles in shingle_sets(batch.column("text"), words):
                np.add.at(counts, _slots(shingles), 1)
        blocks = counts.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch({"block": used, "n": pa.array([x.tobytes() for x in blocks[used]], pa.binary())})

    return run


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, n) -> (block, level): the summed counts of a block on a logarithmic scale, a byte for each slot."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, n in zip(batch.column("block").to_pylist(), batch.column("n").to_pylist(), strict=True):
            sums[block] = sums.get(block, 0) + np.frombuffer(n, dtype=np.int32).astype(np.int64)
    levels = [np.minimum(np.log2(1 + x) * 8, 255).astype(np.uint8).tobytes() for x in sums.values()]
    yield pa.record_batch({"block": pa.array(list(sums), pa.int64()), "level": pa.array(levels, pa.binary())})


def _shingle_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each slot are over all texts; a byte for each slot, however many texts there are."""
    parts = texts.mapInArrow(_counts(words), "block long, n binary").repartition("block")
    levels = np.zeros(((1 << COUNT_BITS) // _BLOCK, _BLOCK), dtype=np.uint8)
    for row in parts.mapInArrow(_levels, "block long, level binary").toLocalIterator():
        levels[row.block] = np.frombuffer(row.level, dtype=np.uint8)
    return levels.ravel()


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) -> (id, n, node, mark)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _node(s) if len(s) else None, _mark(s)) for _, s in shingle_sets(batch.column("text"), words)]
            n, node, mark = zip(*sets, strict=True) if sets else ((), (), ())
            yield pa.record_batch(
                {"id": batch.column("id"), "n": pa.array(n, pa.int64()), "node": pa.array(node, pa.int64()), "mark": pa.array(mark, pa.list_(pa.int64()))}
            )

    return run


def _prefixes(words: int, percent: int, levels: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(text) -> (shingle, node, place, hub, hub_place, n).

    ``place`` packs the size of the set and where the shingle stands in its global order.
    In a batch, the set in which a shingle comes first is its hub; it has no ``hub`` itself
    and stands for all ``n``.  The others name it and so leave the shingle's group, which
    has one row per batch at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, seen = [], set()
            for _, shingles in shingle_sets(batch.column("text"), words):
                size = len(shingles)
                if not size or (node := _node(shingles)) in seen:
                    continue
                seen.add(node)
                length = size - -(-percent * size // 100) + 1
                first = shingles[np.lexsort((shingles, levels[_slots(shingles)]))[:length]]
                parts.append((first, np.full(length, node), np.full(length, size), np.arange(length)))
            if not parts:
                continue
            shingle, node, size, at = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((node, at, shingle))
            shingle, node, size, at = (x[order] for x in (shingle, node, size, at))
            new = np.concatenate([[True], shingle[1:] != shingle[:-1]])
            start = np.flatnonzero(new)
            hub = start[np.cumsum(new) - 1]
            place = size << 32 | at
            yield pa.record_batch(
                {
                    "shingle": shingle.view(np.int64),
                    "node": node,
                    "place": place,
                    "hub": pa.array(node[hub], mask=new),
                    "hub_place": pa.array(place[hub], mask=new),
                    "n": np.diff(np.append(start, len(new)))[np.cumsum(new) - 1].astype(np.int32),
                }
            )

    return run


def _fragments(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(node, text) -> (node, fragment, part): a set cut by the global order of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, out = batch.column("node").to_pylist(), []  # an id can repeat, so texts of other nodes may come along
            for row, shingles in shingle_sets(batch.column("text"), words):
                if not len(shingles) or _node(shingles) != nodes[row]:
                    continue
                cuts = np.searchsorted(shingles, np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(60))
                out += [(nodes[row], i, part.view(np.int64)) for i, part in enumerate(np.split(shingles, cuts)) if len(part)]
            if out:
                node, fragment, part = zip(*out, strict=True)
                yield pa.record_batch({"node": pa.array(node, pa.int64()), "fragment": pa.array(fragment, pa.int32()), "part": pa.array(part, pa.list_(pa.int64()))})

    return run


def _possible(place: Column, other: Column, percent: int) -> Column:
    """Whether two sets whose first common shingle stands at these places can still be similar."""
    (size, at), (other_size, other_at) = ((F.shiftright(x, 32), x.bitwiseAND(F.lit(0xFFFFFFFF))) for x in (place, other))
    most = F.least(size - at, other_size - other_at)
    return ((100 + percent) * most >= percent * (size + other_size)) & (100 * F.least(size, other_size) >= percent * F.greatest(size, other_size))


def _near(mark: str, other: str, sizes: Column, percent: int) -> Column:
    """Whether two sets, by the bits in which their marks differ, can still be similar."""
    differing = sum(F.bit_count(F.col(mark)[i].bitwiseXOR(F.col(other)[i])) for i in range(_MARK_LONGS))
    return (100 + percent) * differing <= (100 - percent) * sizes


def _similar(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, sizes) whose overlap, summed over all fragments, is large enough."""
    left = pairs.join(parts.withColumnsRenamed({"node": "a", "part": "part_a"}), "a")
    both = left.join(parts.withColumnsRenamed({"node": "b", "part": "part_b"}), ["b", "fragment"])
    overlap = both.select("a", "b", "sizes", F.size(F.array_intersect("part_a", "part_b")).alias("common")).groupBy("a", "b", "sizes").agg(F.sum("common").alias("common"))
    return overlap.filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def join_similar(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents link if their sets of ``words``-word shingles (A-Z in lower case) have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest id reachable
    by links.  A text with fewer words is one shingle; one that is NULL or has no word has
    an empty set and links with nothing.  Ids may repeat; a row with a NULL id only joins
    rows with an equal set, and else has a NULL component.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = rows.select("text")
    levels = _shingle_levels(texts, words)

    group = Window.partitionBy("shingle", "hub")
    first = F.min(F.struct(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)), "node", "place")).over(group)
    entries = stored(
        texts.mapInArrow(_prefixes(words, percent, levels), "shingle long, node long, place long, hub long, hub_place long, n int")
        .select("*", first.alias("first"), F.sum("n").over(group).alias("total"))
        .filter("total > 1")
        .select("shingle", "node", "place", F.coalesce("hub", "first.node").alias("hub"), F.coalesce("hub_place", "first.place").alias("hub_place"))
    )
    sets = stored(rows.mapInArrow(_sets(words), "id long, n long, node long, mark array<long>"))
    nodes = sets.filter("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.first("mark").alias("mark"))
    marks = nodes.select("node", "mark")

    def pairs(found: DataFrame, other: str) -> DataFrame:
        sizes = F.shiftright("place", 32) + F.shiftright(f"{other}_place", 32)
        return found.select(F.least("node", other).alias("a"), F.greatest("node", other).alias("b"), sizes.alias("sizes")).distinct()

    def similar(found: DataFrame) -> DataFrame:
        asked = stored(found.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", F.col("least").alias("id")))
        parts = rows.join(asked, "id").select("node", "text").mapInArrow(_fragments(words), "node long, fragment int, part array<long>")
        return stored(_similar(found, stored(parts.dropDuplicates(["node", "fragment"])), percent))

    candidates = pairs(entries.filter((F.col("node") != F.col("hub")) & _possible(F.col("place"), F.col("hub_place"), percent)), "hub")
    marked = candidates.join(marks.toDF("a", "mark_a"), "a").join(marks.toDF("b", "mark_b"), "b")
    to_hubs = stored(marked.filter(_near("mark_a", "mark_b", F.col("sizes"), percent)).select("a", "b", "sizes"))
    links = similar(to_hubs)

    # Members of a shingle's group that the hubs have not joined are compared with the rest of it.
    joined = connected_components(links)
    placed = entries.select("shingle", "node", "place").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("shingle").agg(F.min("component").alias("main"), F.max("component").alias("last")).filter("main != last").drop("last")
    apart_yet = placed.join(split, "shingle").join(marks, "node").select("shingle", "node", "place", "component", "mark", "main")
    others = apart_yet.drop("main").toDF("shingle", "other", "other_place", "other_component", "other_mark")
    sizes = F.shiftright("place", 32) + F.shiftright("other_place", 32)
    apart = (F.col("component") != F.col("main")) & (F.col("component") != F.col("other_component"))
    possible = _possible(F.col("place"), F.col("other_place"), percent) & _near("mark", "other_mark", sizes, percent)
    late = apart_yet.join(others, "shingle").filter(apart & possible)
    links = links.unionByName(similar(stored(pairs(late, "other").join(to_hubs, ["a", "b"], "left_anti"))))

    ids = nodes.filter("least is not null").select("node", "least")
    edges = links.join(ids.toDF("a", "x"), "a").join(ids.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    components = connected_components(edges)
    settled = nodes.join(components.withColumnRenamed("node", "least"), "least", "left").select("node", F.coalesce("component", "least").alias("component"))
    return sets.join(settled, "node", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
