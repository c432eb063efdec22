"""Exact inner-product search over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_BITS = 6
QUERY_BITS = 5
QUERIES_PER_BLOCK = 256
"""Queries that are compared with an index block at once; bounds a task's memory."""

SMALL_PART, LARGE_PART, MANY_PARTS = 10_000, 250_000, 128
"""Rows of an index part: few while there are not many parts, since each part gets a copy of all queries."""

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of whole numbers as doubles; shorter vectors end in zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(lengths), max(1, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def _bitmaps(rows: np.ndarray) -> np.ndarray:
    """Packs a last axis of booleans into 64-bit words."""
    wide = np.zeros((*rows.shape[:-1], -(-rows.shape[-1] // 64) * 64), bool)
    wide[..., : rows.shape[-1]] = rows
    return np.packbits(wide, axis=-1, bitorder="little").view(np.uint64)


def _index_block(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """A run of rows as one block: ids, values, the slices of every quantised component, and the quantisation step."""
    low = values.min()
    step = max(1.0, (values.max() - low + 1) / 2**VALUE_BITS)
    levels = np.minimum((values - low) // step, 2**VALUE_BITS - 1).astype(np.uint8).T
    slices = _bitmaps((levels[:, None, :] >> np.arange(VALUE_BITS, dtype=np.uint8)[:, None] & 1).astype(bool))
    return ids, values.astype(np.float32) if np.abs(values).max() < 2**24 else values, slices, step


class _Sum:
    """Adds bitmaps of one row each as binary numbers, column by column."""

    def __init__(self) -> None:
        self.waiting: list[list[np.ndarray]] = []

    def add(self, level: int, bits: np.ndarray) -> None:
        while len(self.waiting) <= level:
            self.waiting.append([])
        self.waiting[level].append(bits)
        if len(self.waiting[level]) == 3:
            a, b, c = self.waiting[level]
            either = a ^ b
            self.waiting[level] = [either ^ c]
            self.add(level + 1, (a & b) | (either & c))

    def slices(self) -> list[np.ndarray]:
        level = 0
        while level < len(self.waiting):
            if len(self.waiting[level]) == 2:
                a, b = self.waiting[level]
                self.waiting[level] = [a ^ b]
                self.add(level + 1, a & b)
            level += 1
        return [bits[0] if bits else None for bits in self.waiting]


def _exact(values: np.ndarray, rows: np.ndarray, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Inner products of pairs of whole-number vectors, held within 64 bits."""
    if np.abs(values).max(initial=0) * np.abs(queries).max(initial=0) * values.shape[1] < 2**53:
        out = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), 100_000):
            some = slice(start, start + 100_000)
            out[some] = np.einsum("ij,ij->i", values[rows[some]].astype(np.float64), queries[at[some]])
        return out
    limit = 2**63 - 1
    products = (sum(int(a) * int(b) for a, b in zip(values[i], queries[j])) for i, j in zip(rows, at))
    return np.array([max(-limit, min(limit, p)) for p in products], np.int64)


def _best(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each query in ``at``, ties to smaller ids."""
    order = np.lexsort((ids, -scores, at))
    ranked = at[order]
    return order[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < count]


def best_in_block(block: tuple[np.ndarray, ...], query_ids: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of each query's ``count`` best rows of a block, its own id left out.

    The quantised components, times the quantised query, are added as bit
    slices.  The sums' slices, from the most significant one down, give the
    sum that ``count`` rows reach.  Rows less than twice the quantisation
    error below it could still be among the best and are scored exactly.
    """
    ids, values, slices, step = block
    width = max(values.shape[1], wanted.shape[1])
    values, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (values, wanted))
    unit = np.maximum(np.abs(wanted).max(axis=1) / (2**QUERY_BITS - 1), 1e-9)
    factors = np.rint(np.abs(wanted) / unit[:, None]).astype(np.int64)
    total = _Sum()
    for component in range(len(slices)):
        negative = np.where(wanted[:, component] < 0, ALL, np.uint64(0))[:, None]
        for bit in range(QUERY_BITS):
            used = np.where(factors[:, component] >> bit & 1, ALL, np.uint64(0))[:, None]
            if used.any():
                for value_bit in range(VALUE_BITS):
                    total.add(bit + value_bit, (slices[component, value_bit] ^ negative) & used)
    there = _bitmaps(ids != query_ids[:, None])
    sums = [np.zeros_like(there) if bits is None else bits for bits in total.slices()]

    tied, missing, reached = there, np.minimum(count, np.bitwise_count(there).sum(axis=1)), np.zeros(len(query_ids), np.int64)
    for level in reversed(range(len(sums))):
        high = tied & sums[level]
        found = np.bitwise_count(high).sum(axis=1)
        enough = found >= missing
        reached += enough.astype(np.int64) << level
        missing = np.where(enough, missing, missing - found)
        tied = np.where(enough[:, None], high, tied & ~sums[level])

    rest = np.abs(wanted) - factors * unit[:, None]
    lengths = np.sqrt((values.astype(np.float64) ** 2).sum(axis=1)).max()
    error = factors.sum(axis=1) / 2 + np.sqrt((rest**2).sum(axis=1)) * lengths / (unit * step)
    least = np.maximum(0, reached - np.ceil(2 * error + 1).astype(np.int64))
    above, level_with = np.zeros_like(there), there
    for level in reversed(range(len(sums))):
        bit = np.where(least >> level & 1, ALL, np.uint64(0))[:, None]
        above |= level_with & sums[level] & ~bit
        level_with = level_with & ~(sums[level] ^ bit)
    near = np.unpackbits((above | level_with).view(np.uint8), axis=1, bitorder="little")[:, : len(ids)]
    at, rows = np.nonzero(near)
    scores = _exact(values, rows, wanted, at)
    best = _best(at, ids[rows], scores, count)
    return at[best], ids[rows[best]], scores[best]


def top_matches(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` vectors with the highest inner product for each query, found exactly.

    Both tables have ``vec_id`` and ``values``, arrays of whole numbers as
    doubles; other columns are ignored.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.  Ties go to the smaller ``vec_id``.  A query never
    matches rows of its own id.  Rows without id or values take no part.
    Missing last components count as 0.  A repeated row is a candidate each
    time; queries that share an id are answered together.  Scores beyond 64
    bits are held at the limit.

    The index is dealt into parts by id, and every part gets a copy of the queries.  A task reads its
    part's vectors first, then lets the queries pass by, so that its memory
    does not depend on their number.
    """
    usable = "vec_id IS NOT NULL AND values IS NOT NULL"
    vectors = vectors.where(usable).select("vec_id", "values")
    size = vectors.count()
    parts = max(1, min(MANY_PARTS, -(-size // SMALL_PART)), -(-size // LARGE_PART))
    indexed = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "*")
    asked = queries.where(usable).select("vec_id", "values").distinct()
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "*")
    dealt = indexed.union(asked).repartitionById(parts, "part").sortWithinPartitions("asks").select("asks", "vec_id", "values")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            begin = batch.num_rows - batch.column(0).true_count  # of the queries
            if begin:
                blocks.append(_index_block(np.asarray(batch.column(1)[:begin]), _matrix(batch.column(2)[:begin])))
            for start in range(begin, batch.num_rows if blocks else 0, QUERIES_PER_BLOCK):
                some = batch.slice(start, QUERIES_PER_BLOCK)
                ids, wanted = np.asarray(some.column(1)), _matrix(some.column(2))
                at, found, scores = (np.concatenate(x) for x in zip(*(best_in_block(block, ids, wanted, count) for block in blocks)))
                best = _best(at, found, scores, count)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (ids[at[best]], found[best], scores[best]))], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(task, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
