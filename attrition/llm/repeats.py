"""Removal of passages that occurred earlier in the corpus, for any unit of text.

A passage is a window of ``window`` consecutive units (words or bytes).  The job never
compares document with document.  It runs in four steps:

1. Every window names its *minimizer*, the run of ``gram`` units in it with the smallest
   hash.  Equal windows name equal runs, and neighbouring windows mostly share one, so a
   text becomes a short list of (run hash, stretch of windows).
2. Run hashes that occur only once in the corpus are dropped: their windows cannot repeat.
3. The remaining stretches are cut from the texts and dealt to *shards* by run hash.  A
   shard holds every copy of the windows it is asked about, so it can settle them alone,
   with the index that the caller passes (``resolve``).
4. The covered spans go back to their documents, which drop them.

Hot passages: copies within one Arrow batch are settled there, so a shard sees a passage at
most once per batch.  Where a run hash is shared by more than ``HOT_ABOVE`` stretches, its
windows are dealt one by one, by their own content, and spread over all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm import sequences as sq

HOT_ABOVE = 5_000
"""Stretches with one run hash beyond which its windows are dealt one by one."""

HELD_BYTES = 1 << 25
"""Text of single windows that is compared and sent in one step."""

SHARD_BYTES = 1 << 20
"""Text that one index covers; a task builds one index after another."""

NO_ID = 1 << 62
"""Documents without an id get one from here on, by their text, so they come after all others."""

Resolver = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
"""(unit codes, offsets of the pieces, place of each piece in the corpus, window) -> for each unit,
whether the window that starts there also starts earlier.  Pieces of one text can overlap."""


@dataclass(frozen=True)
class Unit:
    """What a text consists of: how to code a block of texts, and how to cut and join units."""

    codes: Callable[[sq.Block], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], list[bytes] | bytes]
    join: Callable[[list[bytes] | bytes], bytes]


def _word_codes(block: sq.Block) -> tuple[np.ndarray, np.ndarray]:
    found = sq.words(block)
    return found.hashes, found.offsets


WORDS = Unit(_word_codes, bytes.split, b" ".join)
"""Words are runs of bytes other than space and U+0009 to U+000D; they are joined by one space."""

BYTES = Unit(lambda block: (sq.byte_codes(block.data), block.offsets), bytes, bytes)


_FIELD = 10
_MASK = (1 << _FIELD) - 1
_KEY_BITS = 48


def _stretches(unit: Unit, window: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) -> (key, id, place, n).

    ``place`` packs three numbers, since these rows are many: the first window start, the
    number of windows that share the minimizer, and where it begins after that start.
    Within a batch the first stretch of a key stands for all ``n``.  The others are known to
    repeat and need no meeting: their ``n`` is 0, and bits above the key spread them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = np.asarray(batch.column("id")), []
            for block in sq.blocks(batch.column("text")):
                codes, offsets = unit.codes(block)
                keys, at, count, mark, text = sq.minimizers(codes, offsets, window, gram)
                parts.append((keys, ids[block.first + text], (at - offsets[text]) << 2 * _FIELD | count << _FIELD | mark - at))
            if not parts:
                continue
            keys, ids, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            keys = keys >> np.uint64(64 - _KEY_BITS)  # keys that coincide are told apart by their text later
            _, first, copies = np.unique(keys, return_index=True, return_counts=True)
            n = np.zeros(len(keys), dtype=np.int32)
            n[first] = copies
            spread = sq.mix(sq.mix(ids.astype(np.uint64)) + place.astype(np.uint64)) >> np.uint64(_KEY_BITS) | np.uint64(1)
            keys = np.where(n == 0, spread << np.uint64(_KEY_BITS) | keys, keys)
            yield pa.record_batch({"key": keys.view(np.int64), "id": ids, "place": place, "n": n})

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ...) -> (hot), each key once per batch.

    It takes whole rows, so that its input has the columns, and thereby the exchange, of the other reader.
    """
    for batch in batches:
        yield pa.record_batch({"hot": batch.column("key").unique()})


def _settled(rows: list[tuple]) -> Iterator[tuple]:
    """(key, id, text_key, at, upto, piece): of equal pieces only the earliest keeps its text."""
    earliest: dict[int, tuple] = {}
    contents = [xxhash.xxh3_64_intdigest(row[5]) for row in rows]
    for content, row in zip(contents, rows, strict=True):
        if content not in earliest or row[1:4] < earliest[content]:
            earliest[content] = row[1:4]
    sent = set()
    for content, row in zip(contents, rows, strict=True):
        if earliest[content] < row[1:4]:
            yield (*row[:5], None)
        elif content not in sent:
            sent.add(content)
            yield row


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    """Rows for the shards; neighbouring spans without text become one."""
    out: list[tuple] = []
    for key, doc, text_key, at, upto, piece in rows:
        if piece is not None:
            out.append((key, doc, text_key, at, None, piece))
        elif out and out[-1][5] is None and out[-1][1:3] == (doc, text_key) and out[-1][3] <= at <= out[-1][4]:
            out[-1] = (*out[-1][:4], max(upto, out[-1][4]), None)
        else:
            out.append((doc, doc, text_key, at, upto, None))
    key, doc, text_key, at, upto, piece = zip(*out, strict=True)
    return pa.record_batch(
        {
            "key": np.array([x & 0x7FFFFFFF for x in key], dtype=np.int32),  # keys that coincide only share an index
            "id": pa.array(doc, pa.int64()),
            "where": np.array(text_key, dtype=np.int64) << 32 | np.array(at, dtype=np.int64),
            "upto": pa.array(upto, pa.int32()),
            "piece": pa.array(piece, pa.binary()),
        }
    )


def _pieces(unit: Unit, window: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text_key, text, found) -> (key, id, where, upto, piece), with either ``upto`` or ``piece``; ``where`` packs text key and place.

    A piece is the text under one stretch; its key is its minimizer's content.  Under a hot key each window is a piece, and its
    key is its own content.  Of equal pieces in a batch only the earliest is sent to a shard; the later ones are covered as a
    whole and travel without text.
    """
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.large_binary())
            found = batch.column("found")
            ends, packed = np.asarray(found.offsets), np.asarray(found.values)
            hot, place = (packed < 0).tolist(), np.abs(packed)
            at, count, mark = ((place >> 2 * _FIELD).tolist(), (place >> _FIELD & _MASK).tolist(), (place & _MASK).tolist())
            for i, (doc, text_key) in enumerate(zip(batch.column("id").to_pylist(), batch.column("text_key").to_pylist(), strict=True)):
                units = unit.split(texts[i].as_py() or b"")
                for j in range(ends[i], ends[i + 1]):
                    key = None if hot[j] else digest(unit.join(units[at[j] + mark[j] : at[j] + mark[j] + gram]))
                    upto = min(at[j] + count[j] + window - 1, len(units))
                    if upto - at[j] < window:
                        continue  # a place in another text with this id
                    rows.append((key, doc, text_key, at[j], upto, unit.join(units[at[j] : upto])))
            whole, single, held = [], [], 0
            for row in _settled(rows):
                key, doc, text_key, start, upto, piece = row
                if piece is None or key is not None:
                    whole.append(row)
                    continue
                units = unit.split(piece)
                for k in range(max(1, len(units) - window + 1)):
                    part = unit.join(units[k : k + window])
                    single.append((digest(part), doc, text_key, start + k, start + k + window, part))
                    held += len(part)
                if held > HELD_BYTES:
                    yield _sent(list(_settled(single)))
                    single, held = [], 0
            whole += _settled(single)
            if whole:
                yield _sent(whole)

    return run


def by_key(batches: Iterator[pa.RecordBatch], size: int, key: str = "key") -> Iterator[pa.Table]:
    """Rows sorted by key in tables of about ``size`` bytes that never part the rows of a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) < size:
            continue
        table = pa.Table.from_batches(held)
        keys = np.asarray(table.column(key))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        rows = max(1, int(size / table.nbytes * len(keys)))
        at = 0
        while True:
            later = starts[np.searchsorted(starts, at + rows) :]
            if not len(later):
                break
            yield table.slice(at, later[0] - at)
            at = int(later[0])
        held = table.slice(at).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _spans(unit: Unit, window: int, resolve: Resolver) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(key, id, where, upto, piece), sorted by key -> (id, text_key, span); a span packs its start and end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches, SHARD_BYTES):
            settled = np.asarray(table.column("piece").is_null())
            whole = table.filter(pa.array(settled))
            where, upto = (np.asarray(whole.column(x)).astype(np.int64) for x in ("where", "upto"))
            yield pa.record_batch({"id": whole.column("id").combine_chunks(), "text_key": (where >> 32).astype(np.int32), "span": where << 32 | upto})
            table = table.filter(pa.array(~settled)).combine_chunks()
            if not table.num_rows:
                continue
            doc, where = (np.asarray(table.column(x)) for x in ("id", "where"))
            text_key, at = (where >> 32).astype(np.int32), where & 0xFFFFFFFF
            order = np.lexsort((text_key, doc))
            new = np.zeros(len(order), dtype=np.int64)
            new[1:] = (np.diff(doc[order]) != 0) | (np.diff(text_key[order]) != 0)
            begin = np.empty(len(order), dtype=np.int64)
            begin[order] = np.cumsum(new) << 32
            begin += at
            codes, offsets = unit.codes(sq.whole(table.column("piece")))
            covered = np.concatenate([resolve(codes, offsets, begin, window), [False]])
            edges = np.diff(np.concatenate([[False], covered]).astype(np.int8))
            first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            piece = np.searchsorted(offsets, first, side="right") - 1
            start = at[piece] + first - offsets[piece]
            yield pa.record_batch(
                {
                    "id": doc[piece],
                    "text_key": text_key[piece],
                    "span": start << 32 | (start + last - first + window - 1),
                }
            )

    return run


def _without(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(named, text, spans) -> (named, n_units, n_removed, n_spans, kept)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            spans = batch.column("spans").fill_null([])
            ends, packed = np.asarray(spans.offsets), np.asarray(spans.values)
            out = []
            for i in range(batch.num_rows):
                units = unit.split(texts[i].as_py() or b"")
                n, runs, kept, done = len(units), 0, [], 0
                own = np.sort(packed[ends[i] : ends[i + 1]])
                reached = -1
                for a, b in zip((own >> 32).tolist(), (own & 0xFFFFFFFF).tolist(), strict=True):
                    if a > reached:
                        runs += 1
                        if a > done:
                            kept.append(units[done:a])
                    reached = max(reached, b)
                    done = max(done, b)
                kept.append(units[done:])
                out.append((n, n - sum(map(len, kept)), runs, unit.join(b"".join(kept) if isinstance(units, bytes) else [x for part in kept for x in part])))
            n, removed, runs, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.record_batch(
                {
                    "named": batch.column("named"),
                    "n_units": pa.array(n, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array(runs, pa.int64()),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    return run


def remove_repeats(
    docs: DataFrame, unit: Unit, window: int, gram: int, resolve: Resolver, id_col: str = "doc_id", text_col: str = "text", hot_above: int = HOT_ABOVE
) -> DataFrame:
    """Drop every unit covered by a window that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same document.  All
    windows are judged on the texts as given.  Returns one row per input row: ``id_col``,
    ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary).

    ``window`` is at most 1,000 units.  Odd input: a NULL text is empty; documents with a NULL id come last, ordered by a hash of
    their texts.  Rows that share id and text are one document and are treated alike; rows that share only the id count as
    documents of their own, in a fixed order.  Columns other than the two named are ignored.
    """
    named, text = F.col(id_col).cast("long"), F.col(text_col).cast("string")
    base = docs.select(F.coalesce(named, NO_ID + F.shiftrightunsigned(F.xxhash64(text), 2)).alias("id"), named.alias("named"), text.alias("text"))
    placed = base.select("id", "text").mapInArrow(_stretches(unit, window, gram), "key long, id long, place long, n int")
    counted = placed.withColumn("total", F.sum("n").over(Window.partitionBy("key")))
    hot = counted.filter(F.col("total") > hot_above).mapInArrow(_keys, "hot long").distinct()  # at most one for every hot_above stretches
    key = F.col("key").bitwiseAND(F.lit((1 << _KEY_BITS) - 1))
    marked = F.when(F.col("hot").isNotNull(), -F.col("place")).otherwise(F.col("place"))  # negative: a hot key
    found = (
        counted.filter("total > 1 or n = 0").join(F.broadcast(hot), key == F.col("hot"), "left").groupBy("id").agg(F.collect_list(marked).alias("found"))
    )
    pieces = (
        base.join(found, "id")
        .select("id", F.hash("text").alias("text_key"), "text", "found", "named")  # all of base, so that both joins use one exchange of it
        .mapInArrow(_pieces(unit, window, gram), "key int, id long, where long, upto int, piece binary")
    )
    spans = (
        pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_spans(unit, window, resolve), "id long, text_key int, span long")
        .repartition("id")
        .groupBy("id", "text_key")
        .agg(F.collect_list("span").alias("spans"))
        .withColumnRenamed("id", "of")
    )
    # Joined by id alone for the same reason.
    own = (F.col("id") == F.col("of")) & (F.hash("text") - F.col("text_key").cast("long") == 0)
    return (
        base.join(spans, own, "left")
        .select("named", "text", "spans")
        .mapInArrow(_without(unit), "named long, n_units long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("named", id_col)
    )
