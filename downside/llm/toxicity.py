"""Toxicity scores from a classifier that learns from toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.llm.samples import first_by_hash, held_out, labelled
from downside.llm.shared import cut
from downside.llm.words import LOWER, chunks, span_hashes, words

BUCKETS = 1 << 20
STEMS = (4, 6)
"""Bytes of a word's beginning that are features beside the word itself, as insults are inflected."""

TOXIC_SAMPLE, PLAIN_SAMPLE = 4_000, 12_000
"""Most toxic and unlabelled documents that the model is fitted on."""

TERMS = 600
"""Most features that the model gives weights to."""

LEAST_TEXTS = 5
"""Toxic texts that a feature needs, or a tenth of them where there are fewer than 50."""

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


class Model(NamedTuple):
    weights: np.ndarray  # by feature bucket
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the row and bucket of each word and stem."""
    for chunk in chunks(texts):
        data = LOWER[chunk.data]
        found = words(chunk)
        kept = _LETTER[data]
        places = np.concatenate([[0], np.cumsum(kept)])
        starts, ends = places[found.starts], places[found.ends]
        rows = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
        data = data[kept]
        buckets = [span_hashes(data, starts, ends)]
        for size in STEMS:
            buckets.append(span_hashes(data, starts, np.minimum(ends, starts + size)) ^ np.uint64(size))
        rows, buckets = np.tile(rows, len(buckets)), np.concatenate(buckets)
        yield chunk.first, chunk.last - chunk.first, rows, (buckets % np.uint64(BUCKETS)).astype(np.int64)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, count, rows, buckets in _features(batch.column(1)):
            pairs = np.unique(rows * BUCKETS + buckets)
            lists = np.searchsorted(pairs, np.arange(count + 1) * BUCKETS)
            found = pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array((pairs % BUCKETS).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), found], ["toxic", "features"])


def _telling_features(sample: DataFrame, positives: int, unlabelled: int) -> list[int]:
    """The ``TERMS`` features that toxic texts hold most clearly more often, counted and ranked by Spark."""
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if("toxic").alias("within"), F.count_if(~F.col("toxic")).alias("among"))
    share, usual = F.col("within") / positives, (F.col("among") + 1) / (unlabelled + 1)
    least = min(LEAST_TEXTS, max(1, positives // 10))
    gain = counts.where((F.col("within") >= least) & (share > 2 * usual)).select("feature", (share * F.log(share / usual)).alias("gain"))
    return [row.feature for row in gain.orderBy(F.desc("gain"), "feature").limit(TERMS).collect()]


def _presence(sample: DataFrame, terms: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` the toxic and the unlabelled texts of ``sample`` hold, as 0 and 1; sent to the driver as bits."""
    column_of = np.full(BUCKETS, len(terms), np.int32)
    column_of[terms] = np.arange(len(terms))
    shared = sample.sparkSession.sparkContext.broadcast(column_of)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(terms) + 1), bool)
            lengths = np.asarray(batch.column(1).value_lengths())
            rows[np.repeat(np.arange(len(rows)), lengths), shared.value[np.asarray(batch.column(1).flatten())]] = True
            bits = [row.tobytes() for row in np.packbits(rows[:, :-1], axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["toxic", "bits"])

    found = sample.select("toxic", "features").mapInArrow(task, "toxic boolean, bits binary").toArrow()
    toxic = np.array(found["toxic"], bool)
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(len(toxic), -1)
    return tuple(np.unpackbits(bits[side], axis=1, count=len(terms)).astype(np.float32) for side in (toxic, ~toxic))


def fit_positive_unlabelled(toxic: np.ndarray, plain: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative risk estimator.

    ``toxic`` and ``plain`` have a row per document and 0/1 columns; ``prior`` is
    the share of toxic documents in ``plain``.  The loss of calling unlabelled
    text toxic, less what the toxic part of it contributes, estimates the loss
    on clean text.  Where that falls below zero the model has begun to fit the
    sample, and the step goes back up that part alone.
    """
    weights, moments = np.zeros(toxic.shape[1] + 1), np.zeros((2, toxic.shape[1] + 1))
    weights[-1] = np.log(prior / (1 - prior))

    def slope_of(pull: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.append(pull.astype(rows.dtype) @ rows, pull.sum()) / len(rows)

    for step in range(1, steps + 1):
        single = weights[:-1].astype(toxic.dtype)  # else each product would convert the whole sample
        at_positive, at_unlabelled = toxic @ single + weights[-1], plain @ single + weights[-1]
        clean_risk = np.logaddexp(0, at_unlabelled).mean() - prior * np.logaddexp(0, at_positive).mean()
        chance, share = 1 / (1 + np.exp(-at_positive)), 1 / (1 + np.exp(-at_unlabelled))
        clean_slope = slope_of(share, plain) - prior * slope_of(chance, toxic)
        slope = prior * slope_of(chance - 1, toxic) + clean_slope if clean_risk >= 0 else -clean_slope
        slope = slope + decay * np.append(weights[:-1], 0)
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope**2
        weights -= rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from toxic documents and unlabelled ones; labels of clean documents only give the prior.

    Both samples are bounded (``TOXIC_SAMPLE``, ``PLAIN_SAMPLE``), with one text of each ``doc_id``.  Features are the
    words and stems that toxic documents hold most clearly more often (see ``LEAST_TEXTS``).  With
    no toxic example, or no clean one, every text scores the share of toxic labels.
    """
    known = labelled(labels, "toxic")
    count = known.agg(F.count("*"), F.coalesce(F.avg((F.col("label") > 0).cast("double")), F.lit(0.0))).first()
    prior = float(count[1])
    model = Model(np.zeros(BUCKETS, np.float32), float(np.log((prior + 1e-4) / (1 - prior + 1e-4))))
    if not 0 < prior < 1:
        return model
    toxic = first_by_hash(known.where("label > 0").select("doc_id"), TOXIC_SAMPLE, 1)
    plain = first_by_hash(docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id")).select("doc_id").distinct(), PLAIN_SAMPLE, 2)
    sample = toxic.withColumn("toxic", F.lit(True)).union(plain.withColumn("toxic", F.lit(False)))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("toxic", "text")
    sample = cut(texts.mapInArrow(_sample_features, "toxic boolean, features array<int>"))
    positives, unlabelled = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not positives or not unlabelled:
        return model
    terms = _telling_features(sample, positives, unlabelled)
    weights, bias = fit_positive_unlabelled(*_presence(sample, terms), prior)
    model.weights[terms] = weights
    return model._replace(bias=bias)


def _scores(model: Model, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and scores of each run of texts; each feature counts once per text."""
    weights, bias = model
    for first, count, rows, buckets in _features(texts):
        weighty = weights[buckets] != 0
        pairs = np.unique(rows[weighty] * BUCKETS + buckets[weighty])
        sums = np.bincount(pairs // BUCKETS, weights[pairs % BUCKETS], count) + bias
        yield first, 1 / (1 + np.exp(-sums))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole ``text``, one row per input row.

    Null and empty texts score the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers, whatever the corpus

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, scores in _scores(shared.value, batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose ``text`` scores under ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, scores in _scores(shared.value, batch.column(text)):
                yield batch.slice(first, len(scores)).filter(pa.array(scores < least))

    return docs.mapInArrow(task, docs.schema)
