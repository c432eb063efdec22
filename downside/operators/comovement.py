"""How far stocks move together, from products of their returns that tasks add up on their own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downside.functions.columns import is_finite_value

MOST_DATES = 92
"""Days of the longest quarter."""

COLUMNS = "quarter_start date, dates long, stocks long, mean_correlation double, leading_share double"


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per quarter, a task's sum of products of every two dates over its stocks.

    Each stock is a vector of its returns less their mean, of length 1, with
    0 where it has none.  A last entry of 1 gives the sums and the number of stocks.
    """
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        quarters, places, returns = np.asarray(batch.column(0)), batch.column(1), batch.column(2)
        lengths = np.asarray(places.value_lengths())
        rows = np.repeat(np.arange(len(lengths)), lengths)
        values = np.asarray(returns.flatten())
        if not len(values):
            continue
        values = values - (np.bincount(rows, values) / lengths)[rows]
        values /= np.sqrt(np.bincount(rows, values**2))[rows]
        vectors = np.zeros((len(lengths), MOST_DATES + 1))
        vectors[rows, np.asarray(places.flatten())] = values
        vectors[:, -1] = 1
        for quarter in np.unique(quarters):
            some = vectors[quarters == quarter]
            totals[quarter] = totals.get(quarter, 0) + some.T @ some
    for quarter, total in totals.items():
        i, j = np.nonzero(np.triu(total))
        columns = [np.full(len(i), quarter), i, j, total[i, j]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["quarter", "i", "j", "product"])


def _figures(products: pd.DataFrame) -> pd.DataFrame:
    """A quarter's row from its summed products; correlations of stocks and products of dates share their eigenvalues."""
    total = np.zeros((MOST_DATES + 1, MOST_DATES + 1))
    total[products.i, products.j] = total[products.j, products.i] = products["product"]
    stocks = round(total[-1, -1])
    mean = ((total[-1, :-1] ** 2).sum() - stocks) / (stocks * (stocks - 1)) if stocks > 1 else None
    share = np.linalg.eigvalsh(total[:-1, :-1])[-1] / stocks
    first = products.iloc[0]
    return pd.DataFrame([[first.quarter_start, first.dates, stocks, mean, share]], columns=[c.split()[0] for c in COLUMNS.split(", ")])


def market_comovement(returns: DataFrame) -> DataFrame:
    """Per calendar quarter, the stocks' mean correlation and the share of their movement that one factor explains.

    Takes ``date``, ``ticker`` and ``daily_return``, at most one row per date and
    ticker; rows without one of them, or with an infinite return, are left out.
    ``dates`` counts those of the quarter on which any stock has a return.
    A stock needs two different returns in a quarter to take part.
    ``mean_correlation`` is NULL for a single stock.

    Correlations of all pairs of stocks are never formed.  Their sum is the
    squared length of the vectors' sum, and their greatest eigenvalue is that of
    a matrix with one row per date, to which every task adds its own stocks.
    """
    rows = returns.where(is_finite_value("daily_return") & F.col("date").isNotNull() & F.col("ticker").isNotNull())
    rows = rows.select("date", "ticker", "daily_return", F.trunc("date", "quarter").alias("quarter_start"))
    in_quarter = Window.partitionBy("quarter_start")
    calendar = rows.select("quarter_start", "date").distinct().select(
        "date",
        (F.row_number().over(in_quarter.orderBy("date")) - 1).alias("place"),
        F.count("*").over(in_quarter).alias("dates"),
        "quarter_start",
    )
    # One row per trading date, whatever the number of stocks.
    placed = rows.join(F.broadcast(calendar.select("date", "place")), "date").groupBy("quarter_start", "ticker")
    entry = F.collect_list(F.struct("place", "daily_return")).alias("entries")
    stocks = placed.agg(entry, F.min("daily_return").alias("low"), F.max("daily_return").alias("high")).where("low < high")
    vectors = stocks.select(F.unix_date("quarter_start").alias("quarter"), "entries.place", "entries.daily_return")
    products = vectors.mapInArrow(_products, "quarter int, i long, j long, product double")
    products = products.groupBy("quarter", "i", "j").agg(F.sum("product").alias("product"))
    lengths = calendar.select(F.unix_date("quarter_start").alias("quarter"), "quarter_start", "dates").distinct()
    return products.join(F.broadcast(lengths), "quarter").groupBy("quarter").applyInPandas(_figures, COLUMNS)
