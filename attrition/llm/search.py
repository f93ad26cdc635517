"""Exact ranked lexical search of many items over all documents, each distinct bag scored once.

What an item scores in a document follows from the document's *bag*: how often it holds each
word of the items, and one number for its length.  Copies, and short texts that are the same
to the items, share a bag.  So documents are reduced to bags, equal bags become a class, a
class is scored once for all items, and its documents take the score in the order of their ids.

1. One pass over the texts writes the bags, from which the corpus statistics follow.
2. Bags are dealt by hash and told apart in full.  Only the first ``top`` documents of a class
   can be among the first ``top`` of an item, so equal bags of a task travel as one row.
3. Each task scores its classes and keeps ``top`` documents for an item; the best of these win.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm import sequences as sq
from attrition.llm.contamination import normalised_words
from attrition.llm.storage import stored

ITEM_TERMS = 1 << 20
"""Distinct words of the items that one search holds in a task; more items are searched in turn, in several parts."""

SCORED_PAIRS = 1 << 22
"""Products of a document word and an item that are computed in one step."""

_BETWEEN = np.array([i for i in range(128) if not chr(i).isalnum()])
_BAG = "doc long, m long, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class ItemIndex:
    """The items' words: sorted hashes, and for each word the items that hold it and how often."""

    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    counts: np.ndarray
    n_items: int


def _index(words: pa.Table) -> ItemIndex:
    """From the words of the items, one row (item, word) for each occurrence."""
    if not words.num_rows:
        none = np.zeros(0, dtype=np.int64)
        return ItemIndex(none.astype(np.uint64), np.zeros(1, dtype=np.int64), none, none, 0)
    found = words.column("word").combine_chunks()
    hashes = sq.words(sq.whole(found), between=_BETWEEN).hashes
    item = np.asarray(words.column("item")).astype(np.int64)
    names, term = np.unique(hashes, return_inverse=True)
    n_items = int(item.max()) + 1
    pairs, counts = np.unique(term * n_items + item, return_counts=True)
    return ItemIndex(names, np.searchsorted(pairs // n_items, np.arange(len(names) + 1)), pairs % n_items, counts, n_items)


def _bags(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc, text) -> (doc, m, terms, counts); ``m`` is the number of all words in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in sq.blocks(batch.column("text")):
                found = sq.words(block, lower=True, between=_BETWEEN)
                n = np.diff(found.offsets)
                at = np.minimum(np.searchsorted(index.hashes, found.hashes), max(len(index.hashes) - 1, 0))
                known = index.hashes[at] == found.hashes if len(index.hashes) else np.zeros(len(at), dtype=bool)
                row = np.repeat(np.arange(len(n)), n)[known]
                pairs, counts = np.unique(row << 32 | at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs >> 32, np.arange(len(n) + 1)), pa.int32())
                terms, counts = (pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs & 0xFFFFFFFF, counts))
                docs = batch.column("doc").slice(block.first, len(n))
                yield pa.record_batch([docs, pa.array(n, pa.int64()), terms, counts], names=["doc", "m", "terms", "counts"])

    return run


def _order(doc: int | None) -> tuple[bool, int]:
    """Ids ascend, and documents without one come last."""
    return doc is None, doc or 0


def _joined(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc, m, terms, counts) -> (key, m, terms, counts, docs): equal bags of a batch as one row with their first documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            ends = np.asarray(terms.offsets)
            flat = np.column_stack([np.asarray(terms.values), np.asarray(counts.values)]).astype(np.int32)
            classes: dict[tuple[int, bytes], list] = {}
            for i, (doc, m) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("m").to_pylist(), strict=True)):
                classes.setdefault((m, flat[ends[i] : ends[i + 1]].tobytes()), [i]).append(doc)
            rows = pa.array([x[0] for x in classes.values()], pa.int64())
            keys = [xxhash.xxh3_64_intdigest(bag, seed=m) & 0x7FFFFFFFFFFFFFFF for m, bag in classes]
            docs = [sorted(x[1:], key=_order)[:top] for x in classes.values()]
            out = [pa.array(keys, pa.int64()), *(batch.column(c).take(rows) for c in ("m", "terms", "counts")), pa.array(docs, pa.list_(pa.int64()))]
            yield pa.record_batch(out, names=["key", "m", "terms", "counts", "docs"])

    return run


def _scores(index: ItemIndex, weights: np.ndarray, m: np.ndarray, row: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Scores of bags (one ``m`` each) for all items; entries name their bag by ``row``."""
    value = weights[terms] * (1_000_000_000 * counts // (1_000 * counts + 12 * m[row]))
    held = index.starts[terms + 1] - index.starts[terms]
    at = np.repeat(index.starts[terms] - np.cumsum(held) + held, held) + np.arange(held.sum())
    out = np.zeros(len(m) * index.n_items, dtype=np.int64)
    np.add.at(out, np.repeat(row, held) * index.n_items + index.items[at], np.repeat(value, held) * index.counts[at])
    return out.reshape(len(m), index.n_items)


def _best(index: ItemIndex, weights: np.ndarray, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bags sorted by key -> (item, doc, score): the first ``top`` documents of the task for each item."""
    held = index.starts[1:] - index.starts[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, tuple[bool, int]]]] = [[] for _ in range(index.n_items)]  # (minus score, id)
        ready: list[tuple[int, np.ndarray, np.ndarray, list]] = []
        pairs = 0

        def score() -> None:
            row = np.repeat(np.arange(len(ready)), [len(x[1]) for x in ready])
            found = _scores(index, weights, np.array([x[0] for x in ready]), row, *(np.concatenate([x[i] for x in ready]).astype(np.int64) for i in (1, 2)))
            least = np.array([-docs[-1][0] if len(docs) == top else 1 for docs in best])
            least = np.maximum(least, np.partition(np.vstack([found, np.ones((top, index.n_items), dtype=np.int64)]), -top, axis=0)[-top])
            for i, bag in zip(*np.nonzero((found >= least).T), strict=True):
                best[i] += [(-int(found[bag, i]), _order(doc)) for doc in ready[bag][3]]
            for docs in best:
                docs.sort()
                del docs[top:]
            ready.clear()

        classes: dict[tuple[int, bytes, bytes], list] = {}
        now = None

        def close() -> None:
            nonlocal pairs
            for (m, terms, counts), docs in classes.items():
                terms, counts = np.frombuffer(terms, dtype=np.int32), np.frombuffer(counts, dtype=np.int32)
                ready.append((m, terms, counts, docs))
                pairs += int(held[terms].sum()) + index.n_items
            classes.clear()
            if pairs > SCORED_PAIRS:
                score()
                pairs = 0

        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            ends, terms, counts = np.asarray(terms.offsets), np.asarray(terms.values), np.asarray(counts.values)
            for i, (key, m, docs) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "m", "docs")), strict=True)):
                if key != now:
                    close()
                    now = key
                bag = (m, terms[ends[i] : ends[i + 1]].tobytes(), counts[ends[i] : ends[i + 1]].tobytes())
                classes[bag] = sorted(classes.get(bag, []) + docs, key=_order)[:top]
        close()
        if ready:
            score()
        rows = [(i, None if doc[0] else doc[1], -s) for i, docs in enumerate(best) for s, doc in docs]
        if rows:
            item, doc, s = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(s, pa.int64())], names=["item", "doc", "score"])

    return run


def _search(docs: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """(item, doc, score) of the best documents for the items in ``words`` (item, word), whose numbers have no gap."""
    index = _index(words.toArrow())
    bags = stored(docs.mapInArrow(_bags(index), _BAG))
    size = bags.agg(F.count(F.when(F.col("m") > 0, 1)).alias("docs"), F.coalesce(F.sum("m"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(index.hashes), dtype=np.int64)
    for x in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_batches():
        holding[np.asarray(x.column("term"))] = np.asarray(x.column("count"))
    weights = np.floor(1000 * np.log((2 * size.docs + 2) / (2 * holding + 1))).astype(np.int64)
    length = F.expr(f"75 + (25 * m * {size.docs}L) div {max(size.words, 1)}L")
    classes = bags.filter(F.size("terms") > 0).withColumn("m", length).mapInArrow(_joined(top), "key long, m long, terms array<int>, counts array<int>, docs array<long>")
    return classes.repartition("key").sortWithinPartitions("key").mapInArrow(_best(index, weights, top), "item int, doc long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  An item scores
    in a document the sum over its words, repeats included, of the word's weight, which falls with
    the number of documents that hold it, times a share that grows with its count in the document
    and falls with the document's length.  All but the weights is integer arithmetic, so scores
    are exact and ties are real: they are ordered by ascending id, documents without an id last.

    Documents that score 0 are left out, so an item without a known word has no row.  A NULL text
    has no word.  Repeated documents each take a rank.  Item rows that agree in id and text are one
    item; those that share only the id are ranked together as one item with the words of all.
    Other columns are ignored.
    """
    texts = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text")).distinct()
    words = texts.select("id", F.explode(normalised_words(F.col("text"))).alias("word"))
    sizes = stored(words.groupBy("id").agg(F.count("*").alias("n"), F.collect_list("word").alias("words")))
    parts = int((sizes.agg(F.sum("n")).first()[0] or 0) // ITEM_TERMS) + 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    number = F.row_number().over(Window.partitionBy("part").orderBy("id")) - 1
    numbered = stored(sizes.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn("item", number))
    found = None
    for part in range(parts):
        own = numbered.filter(F.col("part") == part)
        one = _search(rows, own.select("item", F.explode("words").alias("word")), top).join(own.select("item", "id"), "item")
        found = one if found is None else found.unionByName(one)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), F.col("doc").asc_nulls_last()))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
