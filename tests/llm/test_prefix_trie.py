"""The trie of conversation prefixes against a brute-force version."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from downside.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for i, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1] if node else "")
    out = []
    for node, found in members.items():
        ends = ",".join(str(i) for i in found if len(chats[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(found), len(node), parent, len(found), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(count: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations: a third are copies of one, others branch at every depth, some have no turns."""
    chance = random.Random(5)
    chats = {i: [("user", "é" * chance.randrange(3)) for _ in range(chance.randrange(6))] for i in range(count)}
    chats |= {i: [("system", "be brief"), ("user", "hi"), ("assistant", "hello")] for i in range(0, count, 3)}
    chats[count] = [("user", str(i % 7)) for i in range(600)]
    return chats | {count + 1: chats[count] + [("user", "more")], -5: [("user", "")], -4: [("", "user")]}


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_trie_matches_brute_force(spark, shards):
    chats = made_up(400)
    rows = [(i, n, role or None, text or None, 7, "x") for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    chance = random.Random(6)
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 7, "x")], "conv_id long, turn int, role string, text string, node int, path string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = prefix_trie.prefix_trie(turns, ids)
        assert got.columns == COLUMNS
        assert sorted(map(tuple, got.collect()), key=str) == brute_force(chats)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_null_turns_come_first_and_empty_tables_have_no_nodes(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 3, "user", "a"), (2, 4, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = {i: [("user", "a"), ("user", "b")] for i in (1, 2)}
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == brute_force(chats)
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0
