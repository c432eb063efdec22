"""Near-duplicate documents from an inverted join of MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downside.llm.components import connected_components
from downside.llm.shared import cut
from downside.llm.words import LOWER, chunks, constants, mix, span_hashes, windows, words

COORDINATES = 64
LEAST_MATCHES = 36
"""Coordinates of 64 that a pair must agree in to be compared in full.  At a
similarity of 0.8 a pair agrees in 51 on average with a deviation of 3.2, so
about one such pair in 100,000 stays below the limit."""


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each text's sorted distinct shingle hashes, in runs of rows."""
    for chunk in chunks(texts):
        chunk = chunk._replace(data=LOWER[chunk.data])
        found = words(chunk)
        hashes = span_hashes(chunk.data, found.starts, found.ends)
        sets = []
        for i, j in zip(found.firsts[:-1], found.firsts[1:]):
            sets.append(np.unique(windows(hashes[i:j], min(size, j - i))) if j > i else hashes[:0])
        yield chunk.first, sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set: the least value under each hash function, its number in the low bits."""
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    everything = np.concatenate(sets)
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for i, (factor, shift) in enumerate(constants(2 * COORDINATES, 7).reshape(-1, 2)):
        least = np.minimum.reduceat(everything * (factor | np.uint64(1)) + shift, firsts)
        out[:, i] = least & np.uint64(~np.uint64(COORDINATES - 1)) | np.uint64(i)
    return out


def _lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values.view(np.int64)))


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([int(mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)


def _sign(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column(1), size):
                full = [s for s in sets if len(s)]
                signed = _signatures(full).reshape(-1) if full else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(_digests(sets)),
                        _lists(signed, [COORDINATES * bool(len(s)) for s in sets]),
                    ],
                    ["doc_id", "n_shingles", "digest", "signature"],
                )

    return task


def _expand(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_digests(sets)), _lists(np.concatenate(sets), [len(s) for s in sets])],
                    ["digest", "shingles"],
                )

    return task


def _alike(percent: int) -> Column:
    """Whether two sets, each told by how it differs from the same third set, are similar enough.

    Sizes that rule it out are looked at first.
    """
    x, y = (F.col(f"{side}.size") - F.size(f"{side}.without") + F.size(f"{side}.extra") for side in "xy")
    shared = F.col("x.size") - F.size(F.array_union("x.without", "y.without")) + F.size(F.array_intersect("x.extra", "y.extra"))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * shared >= percent * (x + y))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id``, of any type that has an order, and ``text``; other
    columns are ignored.  Words are
    compared with A-Z in lower case.  A text of fewer than ``shingle_words``
    words is one shingle.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links, its own included) and ``kept`` (``doc_id`` is that smallest one).
    Null texts and texts without words have no shingles and link with
    nothing.  Repeated rows are copies of each other and all carry the same
    values.  Rows without ``doc_id`` cannot be named in a group: they link with
    nothing and are kept.

    Texts with equal sets form one class, which is compared once.  Classes are
    posted under each coordinate and value of their MinHash signature.  A
    pair that agrees in ``LEAST_MATCHES`` coordinates also meets among the
    rarest few of those that either class shares with anyone, so only these
    are joined.  Members of a posting are first held against its earliest
    one, which is linked if the full sets are similar enough.  Only where this
    leaves several groups are members paired across groups; each is then told
    by its differences from the earliest one, which are few for near copies
    and give the exact similarity of any two.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = cut(docs.mapInArrow(_sign(shingle_words), f"doc_id {kind}, n_shingles long, digest long, signature array<long>"))
    classes = cut(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "signature")).alias("least"))
        .select("digest", "least.*")
    )
    coordinates = classes.select("digest", F.explode("signature").alias("key"))
    shared = cut(coordinates.groupBy("key").agg(F.count("*").alias("classes")).where("classes > 1"))
    agreeing = coordinates.join(shared, "key").groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("classes", "key"))).alias("keys"))
    rarest = F.slice("keys.key", F.lit(1), F.size("keys") - LEAST_MATCHES + 1)
    posted = cut(agreeing.where(F.size("keys") >= LEAST_MATCHES).select("digest", F.explode(rarest).alias("key")))

    named = posted.join(classes.select("digest", "doc_id"), "digest")
    hubs = cut(
        named.groupBy("key")
        .agg(F.min(F.struct("doc_id", "digest")).alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", F.col("hub.digest").alias("hub"))
    )
    pairs = cut(posted.join(hubs, "key").select("digest", "hub").distinct())
    compared = pairs.select("digest").distinct().join(classes, "digest").select("doc_id").distinct()
    sets = docs.join(compared, "doc_id", "left_semi").mapInArrow(_expand(shingle_words), "digest long, shingles array<long>")
    signs = classes.select("digest", "signature")
    sets = cut(sets.dropDuplicates(["digest"]).join(signs, "digest"))

    x = sets.select(F.col("digest").alias("d"), F.struct("signature", "shingles").alias("x"))
    y = sets.select(F.col("digest").alias("h"), F.struct("signature", "shingles").alias("y"))
    held = pairs.join(x, F.col("digest") == F.col("d")).join(y, F.col("hub") == F.col("h"))
    held = cut(
        held.select(
            "digest",
            "hub",
            (F.size(F.array_intersect("x.signature", "y.signature")) >= LEAST_MATCHES).alias("agree"),
            F.size("y.shingles").alias("size"),
            F.array_except("y.shingles", "x.shingles").alias("without"),
            F.array_except("x.shingles", "y.shingles").alias("extra"),
        )
    )
    apart = F.size("without") + F.size("extra")
    near = held.where(F.col("agree") & (F.col("digest") != F.col("hub")) & (100 * apart <= (100 - percent) * (F.col("size") + F.size("extra"))))
    near = cut(near.select(F.col("digest").alias("a"), F.col("hub").alias("b")))
    joined = cut(near.groupBy(F.col("a").alias("digest")).agg(F.min("b").alias("group")))
    above = joined.select(F.col("digest").alias("group"), F.col("group").alias("further"))
    joined = joined.join(above, "group", "left").select("digest", F.coalesce("further", "group").alias("group"))
    grouped = cut(posted.join(joined, "digest", "left").select("key", "digest", F.coalesce("group", "digest").alias("label")))
    split = cut(grouped.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key"))
    rest = grouped.join(split.join(hubs, "key"), "key").join(held.drop("agree"), ["digest", "hub"])
    x = rest.select("key", F.struct("digest", "label", "size", "without", "extra").alias("x"))
    y = rest.select(F.col("key").alias("other"), F.struct("digest", "label", "size", "without", "extra").alias("y"))
    across = x.join(y, (F.col("key") == F.col("other")) & (F.col("x.label") < F.col("y.label")) & _alike(percent))
    links = near.union(across.select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b")))

    roots = connected_components(links)
    members = cut(classes.select("digest", "doc_id").join(roots, F.col("digest") == F.col("node")).select("digest", "doc_id", "root"))
    firsts = cut(members.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    named = members.join(firsts, "root").select("digest", "component_id")
    alone = classes.join(named, "digest", "left").select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")).join(cut(alone), "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
