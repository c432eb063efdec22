"""The scheduled run and the backtest of avoiding flagged stocks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from downside.operators.analytics import avoidance_backtest
from downside.plans import  models


def test_avoidance_follows_the_previous_row(spark):
    days = [dt.date(2019, 12, 31)] + [dt.date(2020, 1, d) for d in (2, 3, 6)]
    rows = [
        (days[0], "A", None, True, None), (days[1], "A", 0.1, False, True), (days[2], "A", -0.5, None, True), (days[3], "A", 0.2, False, False),
        (days[0], "B", 0.3, False, False), (days[1], "B", 0.3, False, False), (days[3], "B", 0.0, True, True),
    ]
    frame = spark.createDataFrame(rows, "date date, ticker string, daily_return double, signal_flag boolean, model_flag boolean")
    got = [tuple(r) for r in avoidance_backtest(frame, 2020).orderBy("date").collect()]
    want = [
        (days[1], 2, 0.2, 1.2, 1, 0.3, 1.3, 2, 0.2, 1.2),
        (days[2], 1, -0.5, 0.6, 1, -0.5, 0.65, 0, 0.0, 1.2),
        (days[3], 2, 0.1, 0.66, 2, 0.1, 0.715, 1, 0.0, 1.2),
    ]
    assert got == [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in want]
    assert avoidance_backtest(frame, None).count() == 0


def test_backtest_starts_with_the_first_model(spark, small):
    rows = models.backtest_risk_avoidance(spark, small).orderBy("date").collect()
    years = {r.year for r in models.walk_forward_validation(spark, small).collect()}
    assert rows[0].date.year == min(years)
    assert all(r.model_held <= r.stocks and r.signal_held <= r.stocks for r in rows)
    assert all(r.market_return == r.model_return for r in rows if r.model_held == r.stocks)
