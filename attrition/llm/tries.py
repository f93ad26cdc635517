"""Prefix trie of conversations: what a model that keeps shared beginnings saves, and where chats part ways.

A node is a distinct sequence of first turns.  It is named by a 128-bit digest, so that no
task ever needs the turns themselves again.  Counts over the trie are sums over
conversations, so the conversations are dealt to *shards* in any way: a shard builds the trie
of its own ones as flat numpy arrays, adds up there, and sends one row per node.  A beginning
that a third of all conversations share costs one row per shard.

In a shard, a minimal perfect hash gives every digest a slot.  The digests are stored in the
slots and compared, so a wrong slot cannot go unnoticed.  Totals of subtrees run from the
deepest slots to their parents' slots.

A turn is new in the conversation with the smallest id that has it at this node, and saved in
the others; so tokens saved, like leaves, are counted once over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.sequences import mix
from attrition.llm.storage import stored

SHARD_TURNS = 1 << 19
"""Turns in one shard's arrays; a longer conversation is a shard of its own."""

END_BITS = 12
"""Ids of conversations that end at one node are joined in runs of at most 2 to this power."""

_DIGEST = "a long, b long"


class PerfectHash:
    """A slot from 0 to n - 1 for each of n distinct keys, without storing the keys.

    Keys alone on their place in a bit table keep it; the others try the next, smaller table.
    A slot is the number of used places before it.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        before = 0
        while len(keys):
            size = 2 * len(keys) + 1
            at = self._places(keys, len(self.levels), size)
            used = np.bincount(at, minlength=size) == 1
            rank = before + np.cumsum(used) - 1
            self.levels.append((used, rank))
            before += int(used.sum())
            keys = keys[~used[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out, open_ = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for level, (used, rank) in enumerate(self.levels):
            at = self._places(keys[open_], level, len(used))
            hit = used[at]
            out[open_[hit]] = rank[at[hit]]
            open_ = open_[~hit]
        return out


@dataclass
class Shard:
    """The trie of some conversations; an entry is one place on the path of one conversation."""

    slot: np.ndarray
    """Slot of each entry."""
    parent: np.ndarray
    """Slot of each slot's parent; the root is its own."""
    depth: np.ndarray
    a: np.ndarray
    b: np.ndarray

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray, depth: np.ndarray) -> Shard:
        """Entries are in path order: the one before an entry of depth above 0 is its parent's."""
        salt = np.uint64(0)
        while True:
            keys = mix(a.view(np.uint64) + salt * b.view(np.uint64))
            names, first = np.unique(keys, return_index=True)
            slot = PerfectHash(names).slots(keys)
            at = np.zeros(len(names), dtype=np.int64)
            at[slot[first]] = first
            if (a[at[slot]] == a).all() and (b[at[slot]] == b).all():
                break
            salt += np.uint64(1)  # two digests share a key: take other keys
        before = np.where(depth[at] > 0, at - 1, at)
        return cls(slot, slot[before], depth[at], a[at], b[at])

    def count(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum of the entries' values, or their number, for each slot."""
        out = np.zeros(len(self.parent), dtype=np.int64)
        np.add.at(out, self.slot, 1 if values is None else values)
        return out

    def subtrees(self, values: np.ndarray) -> np.ndarray:
        """Sum over each slot's subtree, from the deepest slots up."""
        out = values.copy()
        order = np.argsort(self.depth, kind="stable")
        cuts = np.searchsorted(self.depth[order], np.arange(1, self.depth.max(initial=0) + 1))
        for level in reversed(np.split(order, cuts)[1:]):
            np.add.at(out, self.parent[level], out[level])
        return out


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order (conv, a, b, words) -> one row per conversation (conv, a, b, words), digests of its beginnings, the empty one first.

    A turn without a digest only names its conversation.
    """
    digest = hashlib.blake2b
    conv, path, words, done = None, b"", [0], []

    def rows() -> pa.RecordBatch:
        convs, paths, counts = zip(*done, strict=True)
        flat = np.frombuffer(b"".join(paths), dtype=np.int64)
        offsets = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (flat[::2], flat[1::2], np.concatenate(counts))]
        done.clear()
        return pa.record_batch([pa.array(convs, pa.int64()), *lists], names=["conv", "a", "b", "words"])

    held = 0
    for batch in batches:
        for now, x, y, n in zip(*(batch.column(c).to_pylist() for c in ("conv", "a", "b", "words")), strict=True):
            if now != conv:
                if conv is not None:
                    done.append((conv, b"".join(path), words))
                    held += len(words)
                    if held > SHARD_TURNS:
                        yield rows()
                        held = 0
                conv, last, path, words = now, bytes(16), [bytes(16)], [0]
            if x is not None:
                last = digest(last + x.to_bytes(8, "little", signed=True) + y.to_bytes(8, "little", signed=True), digest_size=16).digest()
                path.append(last)
                words.append(n)
    if conv is not None:
        done.append((conv, b"".join(path), words))
    if done:
        yield rows()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, Shard]]:
    """(conversations, the row of each entry, its words, trie)."""

    def built(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray, Shard]:
        table = pa.Table.from_batches(held).combine_chunks()
        lengths = table.column("words").combine_chunks().value_lengths().to_numpy()
        row = np.repeat(np.arange(len(lengths)), lengths)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        a, b, words = (np.asarray(table.column(c).combine_chunks().flatten()) for c in ("a", "b", "words"))
        return table, row, words, Shard.build(a, b, depth)

    held: list[pa.RecordBatch] = []
    turns = 0
    for batch in batches:
        at = 0
        for i, n in enumerate(batch.column("words").value_lengths().to_pylist()):
            if turns and turns + n > SHARD_TURNS:
                if i > at:
                    held.append(batch.slice(at, i - at))
                yield built(held)
                held, turns, at = [], 0, i
            turns += n
        held.append(batch.slice(at))
    if turns:
        yield built(held)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths -> (a, b, up_a, up_b, depth, least, n, ends): members of each node, the smallest of them, and how many end there."""
    for table, row, _, trie in _shards(batches):
        conv = np.asarray(table.column("conv"))[row]
        least = np.full(len(trie.parent), np.iinfo(np.int64).max)
        np.minimum.at(least, trie.slot, conv)
        last = np.append(row[1:] != row[:-1], True)
        columns = (trie.a, trie.b, trie.a[trie.parent], trie.b[trie.parent], trie.depth, least, trie.count(), trie.count(last))
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["a", "b", "up_a", "up_b", "depth", "least", "n", "ends"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths with ``top`` and ``leaf`` -> (a, b, leaves, saved): totals of each node's subtree.

    A conversation's turns above depth ``top`` are new in a smaller one; ``leaf`` tells whether it ends in a leaf of its own.
    """
    for table, row, words, trie in _shards(batches):
        top, leaf = (np.asarray(table.column(c))[row] for c in ("top", "leaf"))
        last = np.append(row[1:] != row[:-1], True)
        saved = trie.subtrees(trie.count(np.where(trie.depth[trie.slot] < top, words, 0)))
        leaves = trie.subtrees(trie.count(last & leaf))
        yield pa.record_batch([pa.array(x, pa.int64()) for x in (trie.a, trie.b, leaves, saved)], names=["a", "b", "leaves", "saved"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids in order (a, b, ids) -> (a, b, ends_sha256); a node's runs are never held together."""
    node, state, done = None, None, []
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b, "ends_sha256": x} for a, b, x in done])
            done = []
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": state.hexdigest()}])


def turn_words(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D."""
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


def conversation_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node of the trie of all conversations; a node is a distinct sequence of first turns.

    ``node`` and ``parent`` name the node and its parent (NULL for the root, which stands for no
    turn), ``depth`` is its number of turns.  ``conv_id`` is its smallest member, that is, the
    smallest conversation that begins so, and ``parent_conv_id`` its parent's.  ``n_convs`` counts
    members and ``n_children`` the nodes one turn longer.  ``n_leaves`` and ``saved_tokens`` are
    totals over the subtree with its top: nodes without children, and the words of each node's
    last turn times the members that need not be read again, all but one.  ``ends_sha256`` is the
    SHA-256 of the ids, ascending and joined by commas, of the members that have no further turn.

    Turns are equal if role and text are; a NULL one is empty.  A row in which both are NULL is
    no turn, but its conversation counts, if only as a member of the root.  Turns are ordered by
    ``turn_col``, NULL first, and equal ones by a hash, so repeated rows are turns of their own.
    Rows without a ``conv_col`` are left out; an empty table has no node.  Other columns are
    ignored.  A task holds 20 bytes for each turn of a conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    there = F.col(role_col).isNotNull() | F.col(text_col).isNotNull()
    found = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.when(there, F.xxhash64(F.lit(1), role, text)).alias("a"),
        F.when(there, F.xxhash64(F.lit(2), text, role)).alias("b"),
        turn_words(text).alias("words"),
    )
    ordered = found.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "a", "b")
    paths = stored(ordered.mapInArrow(_paths, "conv long, a array<long>, b array<long>, words array<long>"))

    parts = paths.mapInArrow(_counted, f"{_DIGEST}, up_a long, up_b long, depth long, least long, n long, ends long")
    same = [F.max(c).alias(c) for c in ("up_a", "up_b", "depth")]
    nodes = stored(parts.groupBy("a", "b").agg(*same, F.min("least").alias("least"), F.sum("n").alias("n"), F.sum("ends").alias("ends")))

    # The nodes whose smallest member is one conversation are the lower end of its path.
    own = nodes.groupBy(F.col("least").alias("owner")).agg(F.min("depth").alias("top"), F.max(F.col("depth") * 2 + (F.col("n") == F.col("ends")).cast("int")).alias("low"))
    joined = paths.join(own, F.col("conv") == F.col("owner"), "left")
    marked = joined.select("conv", "a", "b", "words", F.coalesce("top", F.lit((1 << 62))).alias("top"), F.coalesce(F.col("low") % 2 == 1, F.lit(False)).alias("leaf"))
    totals = marked.mapInArrow(_summed, f"{_DIGEST}, leaves long, saved long")

    none = F.lit(0).cast("long")
    children = nodes.filter("depth > 0").select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), F.lit(1).cast("long").alias("children"), none.alias("leaves"), none.alias("saved"))
    below = totals.select("a", "b", none.alias("children"), "leaves", "saved").unionByName(children).groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("children", "leaves", "saved")))

    end = paths.select(F.element_at("a", -1).alias("a"), F.element_at("b", -1).alias("b"), "conv", F.shiftright("conv", END_BITS).alias("run"))
    runs = end.groupBy("a", "b", "run").agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    ends = runs.repartition("a", "b").sortWithinPartitions("a", "b", "run").mapInArrow(_hashed, f"{_DIGEST}, ends_sha256 string")

    names = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("least").alias("up_least"))
    name = lambda a, b: F.concat(F.lpad(F.lower(F.hex(a)), 16, "0"), F.lpad(F.lower(F.hex(b)), 16, "0"))
    return (
        nodes.join(below, ["a", "b"])
        .join(ends, ["a", "b"], "left")
        .join(names, ["up_a", "up_b"])
        .select(
            F.col("least").alias("conv_id"),
            "depth",
            F.when(F.col("depth") > 0, F.col("up_least")).alias("parent_conv_id"),
            F.col("n").alias("n_convs"),
            F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            name("a", "b").alias("node"),
            F.when(F.col("depth") > 0, name("up_a", "up_b")).alias("parent"),
        )
    )
