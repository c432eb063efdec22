"""Regime rules at their boundaries, staging, and the per-date market aggregate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from downside.functions.columns import market_regime, market_trend, risk_signal, trend_regime, vol_regime
from downside.operators.staging import stage_prices
from tests.helpers import raw_frame

D = T.DoubleType()


def test_stock_rules_boundaries(spark):
    rows = [(0.031, 0.9), (0.031, 1.0), (0.03, 0.9), (0.015, 1.1), (0.014, 1.1), (None, None)]
    schema = T.StructType([T.StructField("vol_30", D), T.StructField("price_to_ma200", D)])
    df = spark.createDataFrame(rows, schema).select(
        vol_regime().alias("v"), trend_regime().alias("t"), risk_signal().alias("s")
    )
    assert [tuple(r) for r in df.collect()] == [
        ("high_vol", "downtrend", "risk_off"),
        ("high_vol", "downtrend", "neutral"),
        ("normal_vol", "downtrend", "neutral"),
        ("normal_vol", "uptrend", "neutral"),
        ("low_vol", "uptrend", "risk_on"),
        ("normal_vol", "downtrend", "neutral"),
    ]


def test_market_rules_boundaries(spark):
    rows = [
        (0.026, 0.39, 0.01, 0.51),
        (0.026, 0.4, 0.01, 0.5),
        (0.025, 0.39, 0.0, 0.9),
        (0.014, 0.61, -0.01, 0.39),
        (0.014, 0.6, -0.01, 0.4),
        (None, 0.0, None, 0.0),
    ]
    schema = T.StructType(
        [T.StructField(c, D) for c in ("avg_vol_30", "pct_above_ma200", "avg_return", "pct_above_ma50")]
    )
    df = spark.createDataFrame(rows, schema).select(market_regime().alias("r"), market_trend().alias("t"))
    assert [tuple(r) for r in df.collect()] == [
        ("high_risk", "bullish"),
        ("moderate_risk", "neutral"),
        ("moderate_risk", "neutral"),
        ("low_risk", "bearish"),
        ("moderate_risk", "neutral"),
        ("moderate_risk", "neutral"),
    ]


def test_staging_keeps_spaces_nan_and_repeats(spark):
    d = dt.date(2020, 1, 2)
    t = dt.datetime(2020, 1, 3, 6, 0)
    raw = raw_frame(
        spark,
        [
            (d, "aaa", 1.0, "f.csv", t),
            (d, "bbb", None, "f.csv", t),
            (d, " c ", float("nan"), "f.csv", t),
            (d, "aaa", 1.0, "f.csv", t),
            (None, None, 2.0, "f.csv", t),
        ],
    )
    out = sorted((r.ticker or "", r.adj_close) for r in stage_prices(raw).collect())
    assert len(out) == 4
    assert out[0] == ("", 2.0)
    assert out[1][0] == " C " and out[1][1] != out[1][1]
    assert out[2:] == [("AAA", 1.0), ("AAA", 1.0)]
