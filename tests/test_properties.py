"""Properties of the per-ticker layers on generated price series."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from downside.operators import series
from tests.compare import assert_same_rows, spark_frame
from tests.helpers import prices_frame, trading_days

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

prices = st.lists(st.floats(min_value=1.0, max_value=500.0, allow_nan=False), min_size=2, max_size=40)


def _panel(spark, a, b):
    days = trading_days(max(len(a), len(b)))
    rows = [(d, "AAA", float(p)) for d, p in zip(days, a)] + [(d, "BBB", float(p)) for d, p in zip(days, b)]
    return rows


@SETTINGS
@given(a=prices, b=prices, seed=st.integers(0, 1000))
def test_row_order_and_partitioning_do_not_matter(spark, a, b, seed):
    rows = _panel(spark, a, b)
    base = spark_frame(series.risk_signals(prices_frame(spark, rows)))
    shuffled = prices_frame(spark, rows).orderBy(F.rand(seed)).repartition(3)
    assert_same_rows(spark_frame(series.risk_signals(shuffled)), base)


@SETTINGS
@given(a=prices, b=prices)
def test_tickers_do_not_affect_each_other(spark, a, b):
    rows = _panel(spark, a, b)
    alone = spark_frame(series.risk_signals(prices_frame(spark, [r for r in rows if r[1] == "AAA"])))
    together = spark_frame(series.risk_signals(prices_frame(spark, rows)).where(F.col("ticker") == "AAA"))
    assert_same_rows(together, alone)


@SETTINGS
@given(a=prices)
def test_doubling_prices_keeps_returns_and_signals(spark, a):
    days = trading_days(len(a))
    one = series.risk_signals(prices_frame(spark, [(d, "A", p) for d, p in zip(days, a)]))
    two = series.risk_signals(prices_frame(spark, [(d, "A", 2 * p) for d, p in zip(days, a)]))
    cols = ("date", "daily_return", "vol_30", "drawdown", "vol_regime", "risk_signal")
    assert_same_rows(spark_frame(two.select(*cols)), spark_frame(one.select(*cols)), rel=1e-9, abs_=1e-12)


@SETTINGS
@given(a=prices)
def test_drawdown_never_positive_and_later_prices_change_nothing_earlier(spark, a):
    days = trading_days(len(a) + 5)
    full = [(d, "A", p) for d, p in zip(days, a + [1.0, 900.0, 3.0, 50.0, 7.0])]
    head = full[: len(a)]
    sig_full = series.risk_signals(prices_frame(spark, full))
    assert sig_full.where(F.col("drawdown") > 0).count() == 0
    early = spark_frame(sig_full.where(F.col("date") <= days[len(a) - 1]))
    assert_same_rows(early, spark_frame(series.risk_signals(prices_frame(spark, head))))
