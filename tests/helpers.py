"""Small builders for hand-made price panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from downside.sources.tables import PRICES, RAW_PRICES


def trading_days(n: int, start: dt.date = dt.date(2020, 1, 6)) -> list[dt.date]:
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def prices_frame(spark, rows):
    """rows: (date, ticker, adj_close) tuples."""
    return spark.createDataFrame(rows, PRICES)


def series_frame(spark, ticker: str, closes):
    return prices_frame(spark, [(d, ticker, float(p)) for d, p in zip(trading_days(len(closes)), closes)])


def raw_frame(spark, rows):
    """rows: (date, ticker, adj_close, source_file, loaded_at) tuples."""
    return spark.createDataFrame(rows, RAW_PRICES)


def by_date(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("date").collect()]


SCHEMA_DOUBLE = T.DoubleType()
