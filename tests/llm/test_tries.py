"""The prefix trie of conversations on small made-up chats."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from attrition.llm import tries

SCHEMA = "conv_id long, turn int, role string, text string, a int, node string"
ENDS = lambda *ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def chat(conv, *texts):
    return [(conv, i, "user" if i % 2 == 0 else "bot", text, 1, "x") for i, text in enumerate(texts)]


def nodes(spark, rows):
    return sorted((tuple(r)[:8] for r in tries.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("shard_turns", [tries.SHARD_TURNS, 3])
def test_nodes_of_branching_chats(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tries, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tries, "END_BITS", 1)
    # Made-up chats: 7, 9 and 12 are equal, 8 goes on after them, 3 shares their first turn, 5 has no turn.
    rows = [r for c in (9, 7, 12) for r in chat(c, "hello there", "one two three")]
    rows += chat(8, "hello there", "one two three", None) + chat(3, "hello there", "no")
    rows += [(5, 0, None, None, 1, "x"), (None, 0, "user", "lost", 1, "x")]
    assert nodes(spark, rows) == [
        (3, 0, None, 6, 1, 2, 17, ENDS(5)),
        (3, 1, 3, 5, 2, 2, 17, ENDS()),
        (3, 2, 3, 1, 0, 1, 0, ENDS(3)),
        (7, 2, 3, 4, 1, 1, 9, ENDS(7, 9, 12)),
        (8, 3, 7, 1, 0, 1, 0, ENDS(8)),
    ]


def test_turns_differ_by_role_and_cut(spark):
    # Made-up turns whose role and text only join to the same string.
    rows = [(1, None, "ab", "c", 1, "x"), (2, 1, "a", "bc", 1, "x"), (3, 5, None, "", 1, "x"), (4, 6, "", None, 1, "x")]
    assert [r[:6] for r in nodes(spark, rows)] == [(1, 0, None, 4, 3, 3), (1, 1, 1, 1, 0, 1), (2, 1, 1, 1, 0, 1), (3, 1, 1, 2, 0, 1)]


def test_no_conversation_no_node(spark):
    assert nodes(spark, []) == []


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 62, 20_000).astype(np.uint64))
    assert sorted(tries.PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_digests_that_share_a_key_are_told_apart():
    a = np.array([0, 5, 0, 5], dtype=np.int64)
    trie = tries.Shard.build(a, np.array([0, 1, 0, 2], dtype=np.int64), np.array([0, 1, 0, 1]))
    assert len(trie.parent) == 3 and trie.slot[0] == trie.slot[2] and trie.slot[1] != trie.slot[3]
