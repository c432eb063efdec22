"""Byte-level BPE: whole texts to token ids and back."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
"""The public split pattern of byte-level BPE vocabularies; no merge crosses its pieces."""

NO_MERGE = np.iinfo(np.int64).max
CACHED_PIECES = 300_000
TREE_CELLS = 4_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary(NamedTuple):
    """What tasks need of a vocabulary file."""

    byte_ids: np.ndarray  # id of each single byte
    pairs: np.ndarray  # mergeable id pairs, left * 2**32 + right, sorted
    ranks: np.ndarray  # merge rank of each such pair
    merged: np.ndarray  # id that each rank makes
    texts: np.ndarray  # bytes of each id
    special: dict[str, int]  # strings that are one token wherever they stand


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a byte-level BPE file of the tokenizers library, by default from the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    ids, symbols = content["model"]["vocab"], byte_symbols()
    merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    texts = np.full(max([*ids.values(), *special.values()]) + 1, b"", object)
    for token, i in ids.items():
        texts[i] = bytes(symbols[c] for c in token)
    for token, i in special.items():
        texts[i] = token.encode()
    byte_ids = np.zeros(256, np.int64)
    for symbol, byte in symbols.items():
        byte_ids[byte] = ids[symbol]
    return Vocabulary(byte_ids, pairs[order], order, np.array([ids[a + b] for a, b in merges]), texts, special)


def _ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge rank of each pair of ids; an id of -1 merges with nothing."""
    keys = left << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where((vocabulary.pairs[at] == keys) & (left >= 0) & (right >= 0), vocabulary.ranks[at], NO_MERGE)


def _merge(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """Merges each row of ``symbols`` to its end; -1 marks cells without a symbol.

    Every row has a segment tree over its positions.  A leaf holds the rank of
    the pair that starts there, joined with the position, so the root is the
    lowest rank at its leftmost place.  A merge changes three leaves and the
    nodes above them.  All rows take their next merge in one step.
    """
    count, width = symbols.shape
    place = np.arange(width)
    following, preceding = np.tile(place + 1, (count, 1)), np.tile(place - 1, (count, 1))
    tree = np.full((count, 2 * width), NO_MERGE)
    ranks = _ranks(vocabulary, symbols[:, :-1], symbols[:, 1:])
    tree[:, width:-1] = np.where(ranks < NO_MERGE, ranks * width + place[:-1], NO_MERGE)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
        node = at + width
        tree[rows, node] = values
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def pair_at(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        after = following[rows, at]
        right = np.where(after < width, symbols[rows, np.minimum(after, width - 1)], -1)
        found = _ranks(vocabulary, symbols[rows, at], right)
        return np.where(found < NO_MERGE, found * width + at, NO_MERGE)

    rows = np.flatnonzero(tree[:, 1] < NO_MERGE)
    while len(rows):
        rank, at = np.divmod(tree[rows, 1], width)
        gone = following[rows, at]
        after = following[rows, gone]
        symbols[rows, at] = vocabulary.merged[rank]
        symbols[rows, gone] = -1
        following[rows, at] = after
        inner = after < width
        preceding[rows[inner], after[inner]] = at[inner]
        put(rows, gone, np.full(len(rows), NO_MERGE))
        put(rows, at, pair_at(rows, at))
        before = preceding[rows, at]
        inner = before >= 0
        if inner.any():
            put(rows[inner], before[inner], pair_at(rows[inner], before[inner]))
        rows = rows[tree[rows, 1] < NO_MERGE]
    return symbols


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """The ids of each piece as little-endian unsigned 32-bit integers."""
    out: list[bytes] = [b""] * len(pieces)
    lengths = np.array([*map(len, pieces)], np.int64)
    widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    for width in np.unique(widths).tolist():
        members = np.flatnonzero(widths == width)
        for some in np.array_split(members, -(-len(members) * width // TREE_CELLS)):
            symbols = np.full((len(some), width), -1, np.int64)
            data = np.frombuffer(b"".join([pieces[i] for i in some]), np.uint8)
            symbols[np.arange(width) < lengths[some, None]] = vocabulary.byte_ids[data]
            symbols = _merge(vocabulary, symbols)
            there = symbols >= 0
            packed = symbols[there].astype("<u4").tobytes()
            ends = (4 * np.cumsum(there.sum(axis=1))).tolist()
            start = 0
            for i, end in zip(some.tolist(), ends):
                out[i] = packed[start:end]
                start = end
    return out


class Encoder:
    """Encodes texts; remembers the ids of recent pieces, since most recur."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known = {token: int(i).to_bytes(4, "little") for token, i in vocabulary.special.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.known, key=len, reverse=True))) + ")") if self.known else None

    def pieces(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return PIECES.findall(text)
        return [p for i, part in enumerate(self.special.split(text)) for p in ([part] if i % 2 else PIECES.findall(part))]

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [self.pieces(text) for text in texts]
        known = self.known
        new = list({p for pieces in split for p in pieces if p not in known})
        known.update(zip(new, encode_pieces(self.vocabulary, [p.encode() for p in new])))
        out = [b"".join([known[p] for p in pieces]) for pieces in split]
        if len(known) > CACHED_PIECES:
            self.known = {token: known[token] for token in self.vocabulary.special}
        return out


def _runs(batches: Iterator[pa.RecordBatch], cells: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows whose second column takes about ``cells`` bytes."""
    for batch in batches:
        step = max(1, int(batch.num_rows * cells / max(1, batch.column(1).nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole ``text``, one row per input row.

    ``ids`` is binary: little-endian unsigned 32-bit token ids, as token files
    hold them.  Other columns are ignored.  Null and empty texts have no ids.
    Special strings of the vocabulary inside a text are single tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary file's size, whatever the corpus

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for run in _runs(batches):
            ids = encoder([text or "" for text in run.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([run.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id long, ids binary")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that ``ids`` stand for, special tokens included.

    Bytes that are not UTF-8 become replacement characters; null ids are an
    empty text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.texts
        for run in _runs(batches):
            texts = [b"".join(known[np.frombuffer(ids or b"", "<u4")]).decode("utf-8", "replace") for ids in run.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([run.column(0), run.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(task, "doc_id long, ids binary, text string")
