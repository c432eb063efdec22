"""The trie of conversation prefixes, built from sorted shards and a small skeleton."""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.llm.shared import cut

KEY = 16
"""Bytes of the digest that stands for a turn in a conversation's path."""

SHARD = 200_000
"""Conversations that a shard holds at most on average; bounds a task's memory.  Small
tables have a shard for each shuffle partition."""

SAMPLES = 12
"""Conversations per shard that the splitters are chosen from."""

DEPTH = 256
"""Turns of a conversation that a splitter looks at."""


class Skeleton(NamedTuple):
    """The trie of the splitters' paths; node 0 is the root and children follow their parents."""

    splitters: list[tuple[bytes, int]]
    nodes: list[list[int]]  # of each splitter, from the root down
    parents: list[int]


def skeleton_of(splitters: list[tuple[bytes, int]]) -> Skeleton:
    nodes, parents = [], [-1]
    for k, (path, _) in enumerate(splitters):
        shared = 0
        if k:
            before = splitters[k - 1][0]
            while shared < min(len(before), len(path)) // KEY and before[shared * KEY : (shared + 1) * KEY] == path[shared * KEY : (shared + 1) * KEY]:
                shared += 1
        line = nodes[-1][: shared + 1] if k else [0]
        while len(line) <= len(path) // KEY:
            parents.append(line[-1])
            line.append(len(parents) - 1)
        nodes.append(line)
    return Skeleton(splitters, nodes, parents)


class Level(NamedTuple):
    """Nodes of one depth within a shard, in path order."""

    parent: np.ndarray  # place in the level above
    first: np.ndarray  # first conversation of each node
    convs: np.ndarray
    least: np.ndarray
    size: np.ndarray  # code points of the last turn
    skeleton: np.ndarray  # number in the skeleton, or -1


def _levels(ids: np.ndarray, paths: pa.Array, sizes: pa.Array, borders: list[tuple[bytes, list[int]]]) -> list[Level]:
    """The trie of a shard's sorted conversations, level by level.

    A node can have conversations in other shards only if it lies on the path
    of one of the shard's ``borders``, the splitters on either side.
    """
    lengths = np.asarray(sizes.value_lengths())
    starts, points = np.cumsum(lengths) - lengths, np.asarray(sizes.flatten(), np.int64)
    digests = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, 2)
    root = [[-1], [0], [len(ids)], [ids.min()], [0], [0 if borders else -1]]
    levels = [Level(*map(np.array, root))]
    rows, above = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    while True:
        depth = len(levels)
        deeper = lengths[rows] >= depth
        rows, above = rows[deeper], above[deeper]
        if not len(rows):
            return levels
        last = digests[starts[rows] + depth - 1]
        new = np.ones(len(rows), bool)
        new[1:] = (above[1:] != above[:-1]) | (last[1:] != last[:-1]).any(axis=1)
        begins = np.flatnonzero(new)
        parent, first = above[begins], rows[begins]
        skeleton = np.full(len(begins), -1)
        for path, line in borders:
            if len(line) > depth:
                here = np.frombuffer(path[(depth - 1) * KEY : depth * KEY], np.uint64)
                skeleton[(levels[-1].skeleton[parent] == line[depth - 1]) & (last[begins] == here).all(axis=1)] = line[depth]
        convs = np.diff(np.append(begins, len(rows)))
        levels.append(Level(parent, first, convs, np.minimum.reduceat(ids[rows], begins), points[starts[first] + depth - 1], skeleton))
        above = np.cumsum(new) - 1


_PARTS = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("members", pa.string())]
    + [(n, pa.int64()) for n in ("node", "parent", "size", "shard")]
)


def _nodes(shard: int, rows: pa.Table, skeleton: Skeleton) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard from the deepest up: whole ones, and the shard's part of skeleton nodes."""
    ids, paths, sizes = np.asarray(rows["conv_id"]), rows["path"].combine_chunks(), rows["sizes"].combine_chunks()
    borders = [(skeleton.splitters[k][0], skeleton.nodes[k]) for k in (shard - 1, shard) if 0 <= k < len(skeleton.splitters)]
    levels = _levels(ids, paths, sizes, borders)
    lengths = np.asarray(sizes.value_lengths())
    below = None
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        whole = level.skeleton < 0
        children, leaves, saved = np.zeros((3, len(whole)), np.int64)
        if below:
            inside, parent, more_leaves, more_saved = below
            for total, part in ((children, 1), (leaves, more_leaves[inside]), (saved, more_saved[inside])):
                np.add.at(total, parent[inside], part)
        leaves[whole & (children == 0)] = 1
        saved[whole] += ((level.convs - 1) * level.size)[whole]
        below = whole, level.parent, leaves, saved
        # conversations that end in a node come first there, in the order of their ids
        ended = np.concatenate([[0], np.cumsum(lengths == depth)])
        stops = level.first + ended[level.first + level.convs] - ended[level.first]
        members = [",".join(map(str, ids[i:j].tolist())) for i, j in zip(level.first, stops)]
        above = levels[depth - 1] if depth else None
        yield pa.RecordBatch.from_pydict(
            {
                "conv_id": level.least,
                "depth": np.full(len(whole), depth),
                "parent_conv_id": above.least[level.parent] if depth else [None],
                "n_convs": level.convs,
                "n_children": children,
                "n_leaves": leaves,
                "saved_tokens": saved,
                "ends_sha256": [hashlib.sha256(m.encode()).hexdigest() if w else None for m, w in zip(members, whole)],
                "members": [None if w else m for m, w in zip(members, whole)],
                "node": level.skeleton,
                "parent": above.skeleton[level.parent] if depth else [-1],
                "size": level.size,
                "shard": np.full(len(whole), shard),
            },
            _PARTS,
        )


def _join_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each skeleton node's members; the shards' parts arrive in order and one is held at a time."""
    node, state, text = None, None, b""
    for batch in batches:
        done = []
        for number, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if number != node:
                if state:
                    done.append((node, state.hexdigest()))
                node, state, text = number, hashlib.sha256(), b""
            if members:
                state.update(text + members.encode())
                text = b","
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (a digest of every turn, joined) and ``sizes`` (code points of their texts)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY)
    item = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    rows = turns.select("conv_id", item.alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["item"].dataType).alias("item")))
    items = F.sort_array(F.collect_list("item"))  # which skips null items
    rows = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(items.alias("items"))
    return rows.select("conv_id", F.unhex(F.array_join("items.digest", "")).alias("path"), F.col("items.size").alias("sizes"))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Places in path order that deal the conversations into shards of like size, chosen from a few per shard."""
    count = paths.count()
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // SHARD))
    step = max(1, count // (shards * SAMPLES))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(step)) == 0)
    found = sample.select(F.substring("path", 1, DEPTH * KEY).alias("path"), "conv_id").toArrow()
    places = sorted(zip(found["path"].to_pylist(), found["conv_id"].to_pylist()))
    return sorted({places[len(places) * k // shards] for k in range(1, shards)}) if places else []


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one down to whole conversations.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``conversations`` may name, by ``conv_id``, conversations that have
    no turns; they belong to the root alone.  Returns for each node

    * ``conv_id``, its smallest member, and ``depth``, its number of turns;
    * ``parent_conv_id``, the parent's ``conv_id``, null for the root;
    * ``n_convs`` members, ``n_children``, and ``n_leaves``, the childless nodes
      from it down;
    * ``saved_tokens``: what storing each turn once saves from it down, in code
      points: each node's members but one, times the length of its last text;
    * ``ends_sha256``: a digest of the ids of conversations that end there.

    Turns follow by ``turn``, a null one first; those of equal number follow by a
    digest, so repeated rows are repeated turns.  Null roles and texts are
    empty.  Rows without ``conv_id`` belong to no conversation.  No
    conversations, no nodes.

    Conversations are dealt in path order into shards, each of which finishes
    its own part of the trie.  Only beginnings of the splitters' paths can
    reach across shards.  Of this skeleton each shard gives totals, which Spark
    adds up; the driver gets one row per skeleton node.  Copies of one
    conversation are split between shards by id.  A conversation's path, 20
    bytes a turn, is held whole.
    """
    spark = turns.sparkSession
    paths = cut(_paths(turns, conversations))
    skeleton = skeleton_of(_splitters(paths))
    shared = spark.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = shared.value.splitters
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            shards = pa.array([bisect.bisect_right(splitters, key) for key in keys], pa.int64())
            yield pa.RecordBatch.from_arrays([shards, *batch.columns], ["shard", "conv_id", "path", "sizes"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []
        for batch in batches:
            shards = np.asarray(batch.column(0))
            borders = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for i, j in zip(borders, borders[1:]):
                if i < j and shards[i] != shard:
                    if held:
                        yield from _nodes(shard, pa.Table.from_batches(held), shared.value)
                    shard, held = int(shards[i]), []
                held.append(batch.slice(i, j - i))
        if shard is not None:
            yield from _nodes(shard, pa.Table.from_batches(held), shared.value)

    dealt = paths.mapInArrow(deal, "shard long, conv_id long, path binary, sizes array<int>")
    sorted_shards = dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    kinds = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _PARTS)
    parts = cut(sorted_shards.mapInArrow(build, kinds))

    split = parts.where("node >= 0")
    sums = [F.sum(n).alias(n) for n in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    totals = split.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"), *sums)
    members = split.select("node", "members", "shard").repartition("node").sortWithinPartitions("node", "shard")
    ends = members.select("node", "members").mapInArrow(_join_members, "node long, ends_sha256 string")
    found = {row.node: row.asDict() for row in totals.join(ends, "node").collect()}
    for number in sorted(found, reverse=True):  # children before their parents
        node, parent = found[number], found.get(skeleton.parents[number])
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]

    columns = _PARTS.names[:8]
    schema = parts.select(*columns, "node").schema
    across = spark.createDataFrame([tuple(node[c] for c in [*columns, "node"]) for node in found.values()], schema)
    names = F.broadcast(across.select(F.col("node").alias("parent"), F.col("conv_id").alias("name")))
    whole = parts.where("node < 0").join(names, "parent", "left").withColumn("parent_conv_id", F.coalesce("name", "parent_conv_id"))
    return whole.select(columns).union(across.select(columns))
