"""Whitening of embeddings by an exact, bit-sliced scatter matrix."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.llm.shared import cut

LIMBS = 6
"""Parts of 32 bits in which sums leave the tasks, so that Spark adds them exactly."""

MOST = 2**63 - 1


class Whitening(NamedTuple):
    """What :func:`whiten` needs: ``count`` and ``sums`` of the fitted vectors, and their main axes."""

    count: int
    sums: list[int]
    axes: np.ndarray  # a unit vector per component
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _usable(vectors: DataFrame, length: int) -> DataFrame:
    """Rows with all their components, each brought to ``length`` of them; missing last ones are 0."""
    zeros = F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(0), F.lit(length) - F.size("values")))
    even = F.when(F.size("values") == length, F.col("values")).otherwise(F.slice(F.concat("values", zeros), 1, length))
    return vectors.where(F.forall("values", lambda x: x.isNotNull())).withColumn("values", even)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def cross_products(values: np.ndarray) -> np.ndarray:
    """For whole numbers, the exact sum over all rows of each product of two columns.

    Every column is shifted to start at 0 and cut into bit planes, packed 64
    rows to a word.  The rows that have bit a in one column and bit b in
    another, counted by AND and popcount, weigh 2**(a + b).
    """
    count, columns = values.shape
    low = values.min(axis=0)
    shifted = (values - low).view(np.uint64)  # wraps around to the right distance
    width = max(1, int(shifted.max()).bit_length())
    largest = max(abs(int(values.min())), abs(int(values.max())))
    kind = np.int64 if 2 * largest.bit_length() + count.bit_length() < 60 else object
    planes = np.zeros((columns, width, -(-count // 64)), np.uint64)
    for bit in range(width):
        rows = np.packbits((shifted.T >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1, bitorder="little")
        planes.view(np.uint8)[:, bit, : rows.shape[1]] = rows
    weights = np.array([1 << bit for bit in range(width)], kind)
    products = np.zeros((columns, columns), kind)
    for i in range(columns):
        for bit in range(width):
            shared = np.bitwise_count(planes[i:] & planes[i, bit]).sum(axis=2, dtype=np.int64)
            products[i, i:] += shared.astype(kind) @ weights * weights[bit]
    products += np.triu(products, 1).T
    low, sums = low.astype(kind), np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(kind) @ weights
    return products + np.outer(low, sums) + np.outer(sums, low) + count * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's share of all cross-products; a last column of ones gives the sums and the count."""
    total = None
    for batch in batches:
        if batch.num_rows:
            values = _matrix(batch.column(0))
            found = cross_products(np.hstack([values, np.ones((len(values), 1), np.int64)])).astype(object)
            total = found if total is None else total + found
    if total is not None:
        i, j = np.triu_indices(len(total))
        upper = total[i, j]
        limbs = [[v >> 32 * k & 0xFFFFFFFF for v in upper] for k in range(LIMBS - 1)] + [[v >> 32 * (LIMBS - 1) for v in upper]]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in (i, j, *limbs))], ["i", "j", *(f"limb{k}" for k in range(LIMBS))])


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """The mean and main axes of the distinct ``values``, arrays of longs.

    Spark drops repeated vectors and adds up the tasks' cross-products; the
    driver gets one number per pair of dimensions, however many vectors there
    are.  Means are taken out while all sums are whole numbers, so nothing
    cancels.  Axes along which the vectors do not vary are left out, as nothing can
    scale them to variance 1; without vectors there are none.  ``identity_error`` is measured on
    the whitened vectors themselves.  Null vectors and those with null components
    are left out; shorter vectors end in zeros.
    """
    length = vectors.agg(F.coalesce(F.max(F.size("values")), F.lit(0))).first()[0]
    if length < 1:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    distinct = cut(_usable(vectors.select("values"), length).distinct())
    names = ["i", "j", *(f"limb{k}" for k in range(LIMBS))]
    found = distinct.mapInArrow(_scatter, ", ".join(f"{n} long" for n in names))
    found = found.groupBy("i", "j").agg(*[F.sum(n).alias(n) for n in names[2:]]).toArrow().to_pydict()
    scatter = np.zeros((length + 1, length + 1), object)
    for i, j, *limbs in zip(*(found[n] for n in names)):
        scatter[i, j] = scatter[j, i] = sum(limb << 32 * k for k, limb in enumerate(limbs))
    count, sums = scatter[-1, -1], scatter[-1, :-1]
    if not count:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    centred = count * scatter[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / count**2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    varied = np.flatnonzero(variances > total * length * np.finfo(float).eps)[::-1][:components]
    model = Whitening(count, list(sums), axes.T[varied], variances[varied], total, 0.0)
    if not len(varied):
        return model
    white = whiten(distinct.select(F.lit(0).alias("vec_id"), "values"), model)
    pairs = [(i, j) for i in range(len(varied)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    return model._replace(identity_error=max(white.agg(*errors).first()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` moved to the model's mean and scaled to variance 1 along each of its axes.

    Takes ``vec_id`` and ``values``; other columns are ignored.  Returns
    ``vec_id``, ``deviation`` and ``whitened``, an array with a number per axis.
    ``deviation`` is the squared distance from the mean times the square of the
    fitted vectors' number, a whole number, held at the limit of 64 bits.  Null
    vectors and those with null components are left out.  With a model of no
    vectors nothing is returned.
    """
    count, sums, axes, variances, *_ = model
    scaled = axes.T / np.sqrt(variances)
    offsets = np.array(sums, object)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(1))
            furthest = count * max(abs(int(values.min())), abs(int(values.max()))) + max(map(abs, sums))
            if furthest**2 * len(sums) <= MOST:
                apart = count * values - offsets.astype(np.int64)
                deviation = (apart**2).sum(axis=1)
            else:
                apart = count * values.astype(object) - offsets
                deviation = [min(MOST, d) for d in (apart**2).sum(axis=1)]
            white = (apart / count).astype(np.float64) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), lists], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = _usable(vectors.select("vec_id", "values"), len(sums)) if count else vectors.select("vec_id", "values").where("false")
    return usable.mapInArrow(task, f"vec_id {kind}, deviation long, whitened array<double>")
