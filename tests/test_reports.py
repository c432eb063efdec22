"""Reports on prices, sectors and models, each against values worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from downside.config import FEATURE_COLUMNS, RiskConfig
from downside.operators import analytics, models, series
from tests.helpers import prices_frame, trading_days

LANDED = dt.datetime(2021, 1, 1)


def test_max_drawdown_finds_the_latest_date_at_the_peak(spark):
    a, b, c, d, e = trading_days(5)
    rows = [(a, "A", 10.0), (b, "A", 10.0), (c, "A", 5.0), (d, "A", 20.0), (e, "A", 15.0)]
    rows += [(a, "B", 8.0), (b, "B", 2.0), (b, "B", 8.0), (c, "B", 4.0)]  # the peak price again on the day of the trough
    rows += [(a, "C", 0.0), (a, None, 1.0)]
    found = analytics.max_drawdown_by_ticker(series.risk_signals(prices_frame(spark, rows))).collect()
    assert sorted(map(tuple, found)) == [("A", -0.5, c, b, 10.0, 5), ("B", -0.75, b, b, 8.0, 4)]


def test_rolling_beta_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    days = trading_days(90)
    prices = {t: 50 * np.cumprod(1 + rng.normal(0, 0.02, 90)) for t in "ABC"}
    prices["B"][40] = np.nan
    prices["C"][10] = 0.0
    staged = prices_frame(spark, [(d, t, float(p)) for t, ps in prices.items() for d, p in zip(days, ps)])
    got = {(r.ticker, r.date): r.beta_60 for r in series.rolling_beta(staged).collect()}
    returns = {t: [None] + [None if a == 0 else b / a - 1 for a, b in zip(ps, ps[1:])] for t, ps in prices.items()}
    market = [None] + [np.mean([r[i] for r in returns.values() if r[i] is not None]) for i in range(1, 90)]
    for t, own in returns.items():
        for i, day in enumerate(days):
            pairs = [(own[j], market[j]) for j in range(max(0, i - 59), i + 1) if own[j] is not None]
            pairs = [p for p in pairs if np.isfinite(p).all()]
            if len(pairs) < 2:
                assert got[t, day] is None
            else:
                c = np.cov(np.array(pairs).T)
                assert got[t, day] == pytest.approx(c[0, 1] / c[1, 1], abs=1e-9)


def test_a_lone_stock_is_its_own_market(spark):
    staged = prices_frame(spark, [(d, "A", 10.0 + i % 7) for i, d in enumerate(trading_days(30))])
    betas = [r.beta_60 for r in series.rolling_beta(staged).orderBy("date").collect()]
    assert betas[:2] == [None, None] and betas[2:] == pytest.approx([1.0] * 28)


def test_sector_breadth_counts_each_member_once(spark):
    a, b = trading_days(2)
    rows = [
        (a, "X", "risk_off", ["S", "T"]), (a, "X", "neutral", ["S", "T"]), (a, "Y", "neutral", ["S"]),
        (b, "Y", "risk_on", ["S"]), (None, "Y", "risk_off", ["S"]),
    ]
    signals = spark.createDataFrame(rows, "date date, ticker string, risk_signal string, sectors array<string>")
    assert sorted(tuple(r) for r in analytics.sector_risk_breadth(signals).collect()) == [
        (a, "S", 2, 1, 0.5), (a, "T", 1, 1, 1.0), (b, "S", 1, 0, 0.0),
    ]


def _years(spark, flipped_from: int = 9999):
    """Made-up model rows over four years whose first feature drives the label until it is flipped."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(2000):
        day = dt.date(2018, 1, 1) + dt.timedelta(days=int(i * 0.7))
        x = rng.normal(size=len(FEATURE_COLUMNS))
        label = int(x[0] + rng.normal() > 1)
        horizon = None if i % 97 == 0 else day + dt.timedelta(days=14)
        if horizon and horizon.year >= flipped_from:
            label = 1 - label
        rows.append((day, horizon, [float(v) for v in x], label))
    return spark.createDataFrame(rows, "date date, horizon_date date, features array<double>, label int"), rows


def test_walk_forward_learns_from_earlier_prices_only(spark):
    matrix, rows = _years(spark)
    found = {r.year: r for r in models.walk_forward(matrix).collect()}
    assert sorted(found) == [2019, 2020, 2021]
    for year, r in found.items():
        train = [(x, y) for d, h, x, y in rows if h and d.year < year and h.year < year]
        n, events = len(train), sum(y for _, y in train)
        weighted = [(x, y, n / (2 * (events if y else n - events))) for x, y in train]
        fit = models.fit_logistic(spark.createDataFrame(weighted, "features array<double>, label int, weight double"))
        test = [(x, y) for d, _, x, y in rows if d.year == year]
        flags = [fit.intercept + np.dot(fit.coefficients, x) > 0 for x, _ in test]
        hits = sum(f and y == 1 for f, (_, y) in zip(flags, test))
        assert (r.train_rows, r.test_rows, r.flagged, r.true_positives) == (n, len(test), sum(flags), hits)
        assert r.recall == pytest.approx(hits / r.events) and r.precision == pytest.approx(hits / r.flagged)
    flipped = {r.year: r for r in models.walk_forward(_years(spark, flipped_from=2020)[0]).collect()}
    assert [flipped[y].flagged for y in (2019, 2020)] == [found[y].flagged for y in (2019, 2020)]
    assert flipped[2021].flagged != found[2021].flagged


def test_forest_repeats_on_many_rows_and_explains_itself(spark):
    rows = spark.range(80_000).select(
        F.date_add(F.lit("2015-01-01").cast("date"), (F.col("id") / 40).cast("int")).alias("date"),
        (F.col("id") % 40).cast("string").alias("ticker"),
        F.array(*[(F.xxhash64("id", F.lit(i)) % 1000 / 1000.0) for i in range(8)], F.lit(1.0)).alias("features"),
        F.lit(1.0).alias("weight"),
    ).withColumn("label", (F.col("features")[2] > 0.3).cast("int"))
    cfg = RiskConfig(forest_trees=5, forest_depth=4)
    fits = [models.fit_forest(rows, cfg) for _ in range(2)]
    scores = [models.score_forest(rows, m, cfg).agg(F.sum(F.xxhash64("date", "ticker", "risk_prob") % 1000003)).first()[0] for m in fits]
    assert scores[0] == scores[1]
    shares = dict(models.forest_importance(fits[0], cfg))
    assert list(shares) == list(FEATURE_COLUMNS) and sum(shares.values()) == pytest.approx(1.0)
    assert max(shares, key=shares.get) == FEATURE_COLUMNS[2] and shares[FEATURE_COLUMNS[8]] == 0.0
