"""Bounded, repeatable samples of documents for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is in the fifth of all ids whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(False))


def first_by_hash(ids: DataFrame, count: int, seed: int) -> DataFrame:
    """``count`` rows of ``ids`` at most, the same ones whenever ``doc_id`` values are the same."""
    return ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(count)


def labelled(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that models may learn from; repeated ids take their highest label."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & ~held_out("doc_id"))
    return usable.groupBy("doc_id").agg(F.max(F.col(column)).alias("label"))
