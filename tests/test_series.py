"""Per-ticker windows: returns, volatility, moving averages, labels, peak and regimes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from downside.config import DEFAULT, RiskConfig
from downside.operators import series
from downside.operators.staging import stage_prices
from tests.compare import assert_same_rows, spark_frame
from tests.helpers import by_date, prices_frame, series_frame, trading_days

FAST, EXACT = RiskConfig(), RiskConfig(exact_frames=True)


@pytest.mark.parametrize("cfg", [FAST, EXACT], ids=["block_sums", "sliding_frames"])
def test_short_series_hand_worked(spark, cfg):
    df = series_frame(spark, "AAA", [100, 110, 99, 99, 123.75])
    out = series.risk_signals(df, cfg)
    rows = by_date(out, "daily_return", "vol_30", "ma_50", "price_to_ma200", "rolling_peak", "drawdown",
                   "vol_regime", "trend_regime", "risk_signal")
    expected = [
        (None, None, 100, 1, 100, 0, "normal_vol", "downtrend", "neutral"),
        (0.1, None, 105, 1.047619, 110, 0, "normal_vol", "uptrend", "neutral"),
        (-0.1, 0.141421, 103, 0.961165, 110, -0.1, "high_vol", "downtrend", "risk_off"),
        (0.0, 0.1, 102, 0.970588, 110, -0.1, "high_vol", "downtrend", "risk_off"),
        (0.25, 0.149304, 106.35, 1.163611, 123.75, 0, "high_vol", "uptrend", "neutral"),
    ]
    for got, want in zip(rows, expected):
        for g, w in zip(got, want):
            if w is None:
                assert g is None
            elif isinstance(w, str):
                assert g == w
            else:
                assert g == pytest.approx(w, abs=1e-6)


@pytest.mark.parametrize("cfg", [FAST, EXACT], ids=["block_sums", "sliding_frames"])
def test_frame_edges(spark, cfg):
    df = series_frame(spark, "EDGE", range(1, 251))
    last = series.price_features(df, cfg).orderBy(F.col("date").desc()).first()
    assert last["ma_20"] == pytest.approx(240.5)
    assert last["ma_50"] == pytest.approx(225.5)
    assert last["ma_200"] == pytest.approx(150.5)


def test_zero_price_gives_null_return(spark):
    out = series.price_features(series_frame(spark, "Z", [10, 0, 5]))
    assert [r[0] for r in by_date(out, "daily_return")] == [None, -1.0, None]


def test_nan_propagates_then_leaves_the_window(spark):
    closes = [100.0] * 5 + [float("nan")] + [100.0] * 25
    out = by_date(series.price_features(series_frame(spark, "N", closes)), "ma_20", "vol_20")
    assert math.isnan(out[5][0]) and math.isnan(out[24][0])
    assert out[25][0] == pytest.approx(100.0)
    # The NaN row's return and the next row's are NaN; both leave vol_20 twenty rows on.
    assert math.isnan(out[25][1]) and out[26][1] == pytest.approx(0.0)


@pytest.mark.parametrize(
    "tail, event",
    [(94, 1), (96, 0), (95, 1), (None, 0)],
    ids=["plain_event", "plain_non_event", "just_below_cut", "dip_recovers"],
)
def test_labels(spark, tail, event):
    closes = [100] + [100] * 9 + [tail if tail is not None else 100]
    if tail is None:
        closes = [100] + [50] * 9 + [100]
    labels = by_date(series.risk_labels(series_frame(spark, "L", closes)), "future_return_10d", "risk_event")
    assert labels[0][1] == event
    assert all(fr is None and ev == 0 for fr, ev in labels[1:])


def test_label_law_min_n_10_nulls(spark):
    for n in (3, 10, 25):
        labels = series.risk_labels(series_frame(spark, "T", range(1, n + 1)))
        assert labels.where(F.col("future_return_10d").isNull()).count() == min(n, 10)


def test_dataset_repeated_keys_multiply(spark):
    days = trading_days(15)
    rows = [(d, "K", 100.0 + i) for i, d in enumerate(days)] + [(days[0], "K", 100.0)]
    staged = prices_frame(spark, rows)
    p = series.risk_panel(staged)
    ds = series.model_dataset_from_panel(p)
    first = ds.where(F.col("date") == days[0]).count()
    assert first == 4  # two feature rows x two label rows
    assert ds.count() == 4 + (16 - 10 - 2)


def test_block_sums_match_sliding_frames(spark, medium):
    staged = stage_prices(spark.read.parquet(f"{medium}/raw_prices.parquet"))
    fast = series.price_features(staged, FAST).alias("f")
    exact = series.price_features(staged, EXACT).alias("e")
    # Compare row by row on a unique key: the window position.
    w = series.ticker_window()
    key = F.row_number().over(w)
    f = series.price_features(staged, FAST).withColumn("k", key)
    e = series.price_features(staged, EXACT).withColumn("k", key)
    joined = f.join(e, ["ticker", "k"])
    worst = {}
    for c in ("vol_20", "vol_30", "vol_60", "ma_20", "ma_50", "ma_200"):
        rel = F.abs(f[c] - e[c]) / F.greatest(F.abs(e[c]), F.lit(1e-12))
        both_null = f[c].isNull() & e[c].isNull()
        both_nan = F.isnan(f[c]) & F.isnan(e[c])
        worst[c] = joined.where(~both_null & ~both_nan).agg(F.max(F.coalesce(rel, F.lit(1.0)))).first()[0]
    assert all(v is not None and v < 1e-9 for v in worst.values()), worst
    assert fast.count() == exact.count()


def test_one_shuffle_for_the_whole_panel(spark, small):
    staged = stage_prices(spark.read.parquet(f"{small}/raw_prices.parquet"))
    plan = series.risk_panel(staged)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_key_window_needs_no_sort_of_its_own(spark, small):
    from downside.plans import analytics, context

    for job in (context.model_dataset, analytics.event_rate_by_regime, analytics.max_drawdown_by_ticker):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Sort [") == 1 and plan.count("FileScan") == 1


def test_long_series_spread_over_date_ranges(spark):
    """Results stay the same where a third of all rows have no ticker and others have long series."""
    days = trading_days(500)
    rows = [(days[i % 500], None, 40.0 + i * 7 % 31) for i in range(1500)]
    rows += [(d, "LONG", 900.0 if i == 30 else 50.0 + i * 11 % 37) for i, d in enumerate(days)]
    rows += [(days[60], "LONG", 51.0), (days[61], "LONG", float("nan")), (None, "LONG", 44.0), (None, None, 45.0)]
    rows += [(d, t, 10.0 + i % 9) for t in ("A", "B") for i, d in enumerate(days[:120])]
    staged = prices_frame(spark, rows)
    cfg = RiskConfig(longest_series=150)
    dealt = series.in_date_ranges(staged, cfg)
    sizes = {(r.ticker, r.segment): r["count"] for r in dealt.groupBy("ticker", "segment").count().collect()}
    assert len([k for k in sizes if k[0] is None]) >= 10 and len([k for k in sizes if k[0] == "LONG"]) >= 4
    assert max(sizes.values()) <= 150 + 201 + 10 + 3 * 3 and sizes["A", 0] == 120
    for layer in (series.price_features, series.risk_labels, series.risk_signals):
        assert_same_rows(spark_frame(layer(staged, cfg)), spark_frame(layer(staged)))
    split, whole = (series.model_dataset_from_panel(series.risk_panel(staged, c)) for c in (cfg, DEFAULT))
    assert_same_rows(spark_frame(split), spark_frame(whole))


def _most_rows_in_a_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_of_a_large_table_stay_small(spark, monkeypatch):
    """The rows that one task sorts depend on the length of the series, not on the size of the table."""
    monkeypatch.setattr(series, "TASK_ROWS", 20)
    staged = prices_frame(spark, [(d, f"T{t}", 10.0 + t) for t in range(60) for d in trading_days(20)])
    cfg = RiskConfig(longest_series=300)
    for layer in (series.price_features, series.risk_labels, series.risk_signals):
        assert _most_rows_in_a_partition(layer(staged, cfg)) <= 120


def test_sector_report_deals_members_to_small_tasks(spark, small):
    from downside.plans import analytics

    report = analytics.sector_risk_breadth(spark, small, RiskConfig(longest_series=100))
    assert "RepartitionByExpression" in report._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(spark_frame(report), spark_frame(analytics.sector_risk_breadth(spark, small)))


def test_features_pass_over_a_series_four_times(spark):
    """Once for the returns, then once for each level of the rolling sums, whatever the number of averages."""
    features = series.price_features(series_frame(spark, "AAA", [100, 110, 99]))
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Window [" in line for line in plan.splitlines()) <= 4
