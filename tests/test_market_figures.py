"""Ranking quality and comovement against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from downside.operators.comovement import market_comovement
from downside.operators.modeling import ranking_quality
from downside.plans import analytics
from tests.helpers import trading_days


def scored(spark, rows):
    return spark.createDataFrame(rows, "risk_prob double, label int")


def brute_quality(rows):
    events, others = ([p for p, label in rows if label == side] for side in (1, 0))
    wins = sum((e > o) + (e == o) / 2 for e, o in itertools.product(events, others))
    precision, before = 0.0, 0.0
    for cut in sorted({p for p, _ in rows}, reverse=True):
        flagged = [label for p, label in rows if p >= cut]
        recall = sum(flagged) / len(events)
        precision, before = precision + sum(flagged) / len(flagged) * (recall - before), recall
    return len(rows), len(events), wins / len(events) / len(others), precision


@pytest.mark.parametrize("ranges", [1, 7, 200])
def test_ranking_quality_counts_every_pair(spark, ranges):
    chance = random.Random(4)
    rows = [(round(chance.random(), 2) ** 3, int(chance.random() < 0.2)) for _ in range(500)] + [(0.5, 1), (0.5, 0)] * 40
    assert tuple(ranking_quality(scored(spark, rows), ranges).first()) == pytest.approx(brute_quality(rows))
    risen = scored(spark, [(3 * p - 1, label) for p, label in rows])
    assert tuple(ranking_quality(risen, ranges).first()) == pytest.approx(brute_quality(rows))


def test_ranking_quality_by_hand(spark):
    assert tuple(ranking_quality(scored(spark, [(0.9, 1), (0.8, 1), (0.8, 0), (0.1, 0)])).first()) == pytest.approx((4, 2, 0.875, 5 / 6))
    assert tuple(ranking_quality(scored(spark, [(0.9, 0), (0.8, 0)])).first()) == (2, 0, None, None)
    assert tuple(ranking_quality(scored(spark, [(0.9, 1)])).first()) == (1, 1, None, 1.0)
    assert tuple(ranking_quality(scored(spark, [])).first()) == (0, 0, None, None)


def brute_comovement(returns):
    out = {}
    quarters = {}
    for day, ticker, value in returns:
        quarters.setdefault(dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1), []).append((day, ticker, value))
    for start, rows in quarters.items():
        days = sorted({d for d, _, _ in rows})
        vectors = []
        for ticker in sorted({t for _, t, _ in rows}):
            own = {d: v for d, t, v in rows if t == ticker}
            if len(set(own.values())) > 1:
                vector = np.array([own[d] - np.mean(list(own.values())) if d in own else 0 for d in days])
                vectors.append(vector / np.linalg.norm(vector))
        if vectors:
            correlations = np.array(vectors) @ np.array(vectors).T
            count = len(vectors)
            mean = (correlations.sum() - count) / (count * (count - 1)) if count > 1 else None
            out[start] = (len(days), count, mean, np.linalg.eigvalsh(correlations)[-1] / count)
    return out


def test_comovement_matches_all_pairs(spark):
    chance = random.Random(8)
    market = {d: chance.gauss(0, 0.01) for d in trading_days(150)}
    returns = [(d, f"T{t}", t % 3 * m + chance.gauss(0, 0.01)) for d, m in market.items() for t in range(12) if chance.random() < 0.8]
    returns += [(d, "FLAT", 0.0) for d in market] + [(dt.date(2021, 1, 4 + i), "ALONE", 0.1 * i) for i in range(3)]
    odd = [(None, "T1", 0.1), (dt.date(2020, 1, 7), None, 0.1), (dt.date(2020, 1, 8), "NEW", float("inf")), (dt.date(2020, 1, 8), "NEW", None)]
    frame = spark.createDataFrame(returns + odd, "date date, ticker string, daily_return double")
    got = {r.quarter_start: tuple(r)[1:] for r in market_comovement(frame).collect()}
    want = brute_comovement(returns)
    assert set(got) == set(want) and want[dt.date(2021, 1, 1)][1] == 1
    for start, figures in want.items():
        assert got[start] == pytest.approx(figures)
    assert market_comovement(frame.where("false")).count() == 0


def test_comovement_of_the_stored_prices(spark, odd):
    rows = analytics.market_comovement(spark, odd).collect()
    assert rows and all(1 / r.stocks - 1e-9 <= r.leading_share <= 1 + 1e-9 for r in rows)
