"""Quality scores from a factorisation machine over hashed words and text structure."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.llm.samples import first_by_hash, labelled
from downside.llm.words import LOWER, chunks, span_hashes, words

WORD_BUCKETS = 512
BINS = 10
RANK = 8
SAMPLE = 8_000
"""Most documents of each label that the model is fitted on."""

SYMBOLS, STOPS, PIPES = "#*$%&<>{}\\^~=_@", ".!?", "|"
MEASURES = 10
WIDTH = WORD_BUCKETS + MEASURES * BINS


class Model(NamedTuple):
    """Bias, weight of each feature, and its factors (features by rank)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _member(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[*characters.encode()]] = True
    return out


_UPPER, _SYMBOL, _STOP, _PIPE = _member("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _member(SYMBOLS), _member(STOPS), _member(PIPES)
_DIGIT = _member("0123456789")


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and the feature rows of each run of texts.

    Hashed words are weighed by the root of their share in the text.  Each
    measure of structure and size sets one of ``BINS`` columns to 1.
    """
    for chunk in chunks(texts):
        count = chunk.last - chunk.first
        found = words(chunk)
        sizes = np.diff(found.firsts)
        rows = np.repeat(np.arange(count), sizes)
        total, length = np.maximum(sizes, 1), np.maximum(np.diff(chunk.offsets), 1)
        hashes = span_hashes(LOWER[chunk.data], found.starts, found.ends)
        tokens = np.bincount(rows * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=count * WORD_BUCKETS)
        tokens = np.sqrt(tokens.reshape(count, WORD_BUCKETS) / total[:, None])

        def share(member: np.ndarray) -> np.ndarray:
            seen = np.concatenate([[0], np.cumsum(member[chunk.data])])
            return np.diff(seen[chunk.offsets]) / length

        order = np.lexsort((hashes, rows))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
        distinct = np.bincount(rows[order][fresh], minlength=count)
        same = np.zeros(len(rows), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
        measures = [
            3 * share(_UPPER),
            20 * share(_SYMBOL),
            10 * share(_STOP),
            20 * share(_PIPE),
            5 * share(_DIGIT),
            distinct / total,
            np.bincount(rows, same, count) / total,
            np.log2(total) / 14,
            np.log2(length) / 18,
            length / total / 20,
        ]
        bins = np.minimum((np.array(measures).T * BINS).astype(np.int64), BINS - 1)
        structure = np.zeros((count, MEASURES * BINS))
        np.put_along_axis(structure, bins + np.arange(MEASURES) * BINS, 1.0, axis=1)
        yield chunk.first, np.hstack([tokens, structure]).astype(np.float32)


def predict(model: Model, rows: np.ndarray) -> np.ndarray:
    """The probability of good quality for each feature row.

    All pairwise interactions are summed in linear time: half of the squared
    sum less the sum of squares, for each factor.
    """
    pairs = ((rows @ model.factors) ** 2 - rows**2 @ model.factors**2).sum(axis=1) / 2
    return 1 / (1 + np.exp(-np.clip(model.bias + rows @ model.weights + pairs, -30, 30)))


def fit_factorisation_machine(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.01, decay: float = 1e-5) -> Model:
    """Minimises the weighted logistic loss by Adam over shuffled small batches; repeatable."""
    random = np.random.default_rng(5)
    mean = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    values = [np.array(np.log(mean / (1 - mean))), np.zeros(rows.shape[1]), random.normal(0, 0.05, (rows.shape[1], RANK))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(rows)), -(-len(rows) // batch)):
            x, step = rows[some].astype(np.float64), step + 1
            error = (predict(Model(*values), x) - labels[some]) * weights[some] / len(some)
            sums = x @ values[2]
            slopes = [error.sum(), x.T @ error, x.T @ (error[:, None] * sums) - values[2] * (x**2).T.dot(error)[:, None]]
            for i, slope in enumerate(slopes):
                slope = slope + decay * values[i] * (i > 0)
                first, second = moments[i] = 0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2
                values[i] = values[i] - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(float(values[0]), values[1].astype(np.float32), values[2].astype(np.float32))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows in _features(batch.column(1)):
            packed = pa.array([row.astype(np.float16).tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), packed], ["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from ``SAMPLE`` documents of each label at most, weighed back to the labels' shares.

    Of rows that share a ``doc_id`` one text is used.

    Without labels every text scores 0.5; with labels of one kind, close to that one.
    """
    known = labelled(labels, "quality").withColumn("label", (F.col("label") > 0).cast("int"))
    counts = {row["label"]: row["n"] for row in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    sides = [first_by_hash(known.where(F.col("label") == side), SAMPLE, 3) for side in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(sides[0].union(sides[1])), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("label", "text")
    found = texts.mapInArrow(_sample_features, "label int, features binary").toArrow()
    if not found.num_rows:
        return Model(0.0, np.zeros(WIDTH, np.float32), np.zeros((WIDTH, RANK), np.float32))
    rows = np.frombuffer(b"".join(found["features"].to_pylist()), np.float16).reshape(-1, WIDTH).astype(np.float32)
    label = np.array(found["label"], np.float64)
    order = np.lexsort([*rows[:, WORD_BUCKETS : WORD_BUCKETS + 3].T, rows[:, 0], rows[:, 1], rows[:, 2], label])
    rows, label = rows[order], label[order]
    shares = np.array([counts.get(side, 0) / max(1, (label == side).sum()) for side in (0, 1)])
    weights = shares[label.astype(int)]
    return fit_factorisation_machine(rows, label, weights / weights.mean())


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole ``text``, one row per input row.

    Null texts score as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in _features(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(predict(shared.value, rows).astype(np.float64))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id long, score double")
