"""Staging and keyed price tables.

``stage_prices`` is the light-touch standardisation the feature layers read:
upper-case tickers, drop rows without a price, keep everything else (spaces,
NaN, bad ticks, repeats) so that the raw data's problems stay visible
downstream.  ``latest_per_key`` is the keyed merge used for restatements: one
row per (date, ticker key), the most recently landed value winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.functions.columns import key_ticker

KEYED_SCHEMA = "date date, ticker string, adj_close double, loaded_at timestamp_ntz, source_file string"
KEYED_COLUMNS = ("date", "ticker", "adj_close", "loaded_at", "source_file")


def stage_prices(raw: DataFrame) -> DataFrame:
    """Upper-case tickers (Unicode rules, no trim) and drop NULL prices.

    NaN, zero and negative prices stay; no key is de-duplicated.
    """
    return raw.where(F.col("adj_close").isNotNull()).select(
        "date", F.upper("ticker").alias("ticker"), "adj_close"
    )


def keyed_rows(landed: DataFrame) -> DataFrame:
    """Landed rows in key form; rows without a usable key are left out."""
    return (
        landed.select(
            "date",
            key_ticker("ticker").alias("ticker"),
            "adj_close",
            "loaded_at",
            "source_file",
        )
        .where(F.col("date").isNotNull() & F.col("ticker").isNotNull() & (F.length("ticker") > 0))
    )


def latest_per_key(keyed: DataFrame) -> DataFrame:
    """One row per (date, ticker): the greatest ``loaded_at`` wins.

    Ties on ``loaded_at`` go to the greater price, NULL lowest and NaN
    highest, which is exactly Spark's ordering of a struct of the two, so the
    choice is one ``max`` per key.  The aggregate is partial: each task keeps
    one candidate per key before the shuffle, so a landing file that repeats
    keys many times sends each key once.
    """
    winner = F.max(F.struct("loaded_at", "adj_close", "source_file")).alias("w")
    return keyed.groupBy("date", "ticker").agg(winner).select(
        "date", "ticker", "w.adj_close", "w.loaded_at", "w.source_file"
    )


def upsert_prices(landed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge landed rows into a keyed table (which may be absent).

    The merge is a max per key over old and new rows together, so applying
    rows in any batches, in any order, or twice gives the same table.
    """
    rows = keyed_rows(landed)
    if current is not None:
        rows = current.select(*KEYED_COLUMNS).unionByName(rows)
    return latest_per_key(rows)


def prices_as_of(raw: DataFrame, as_of: str) -> DataFrame:
    """The keyed price table as it stood at landing time ``as_of``.

    The ``loaded_at`` filter reaches the Parquet scan, so only row groups
    landed by then are read.
    """
    # Landing times carry no zone; so does the cut-off, whatever the session zone.
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return upsert_prices(raw.where(F.col("loaded_at") <= cutoff))
