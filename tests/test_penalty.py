"""Choosing the logistic penalty year by year, against plain numpy, and training rows that know no test price."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from downside.config import RiskConfig
from downside.operators import modeling, models
from downside.plans import models as jobs

CFG = RiskConfig(features=("a", "b"))
DAY = dt.timedelta(days=1)


def made_up():
    """Four years of days with two features; labels are decided 14 days later."""
    chance = np.random.default_rng(11)
    for i in range(0, 4 * 365, 3):
        day, features = dt.date(2019, 1, 1) + i * DAY, chance.normal(size=2)
        label = int(features[0] + chance.normal() > 1.2) if day.year > 2019 or i > 200 else 0
        yield day, day + 14 * DAY, features.tolist(), label


def fitted(x, y, penalty):
    x = np.hstack([np.ones((len(x), 1)), x])
    weight = np.where(y == 1, len(y) / 2 / max(1, y.sum()), len(y) / 2 / max(1, (1 - y).sum()))
    theta, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        theta -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge, x.T @ (weight * (p - y)) + ridge @ theta)
    return theta


def test_losses_match_plain_numpy(spark):
    rows = list(made_up())
    matrix = spark.createDataFrame(rows, "date date, horizon_date date, features array<double>, label int")
    got = models.penalty_losses(matrix, (0.01, 100.0), CFG)
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    year, known = np.array([r[0].year for r in rows]), np.array([r[1].year for r in rows])
    for penalty, (count, loss) in got.items():
        z, label = [], []
        for target in (2020, 2021, 2022):
            before = known < target
            theta = fitted(x[before], y[before], penalty)
            z += list(theta[0] + x[year == target] @ theta[1:])
            label += list(y[year == target])
        z, label = np.array(z), np.array(label)
        losses = np.log1p(np.exp(np.where(label == 1, -z, z)))
        assert (count, loss) == (len(z), pytest.approx((losses[label == 1].mean() + losses[label == 0].mean()) / 2, rel=1e-6))
    assert models.penalty_losses(matrix.where("label = 0"), (1,), CFG) == {1.0: (0, None)}


def test_no_training_label_reaches_into_the_test_period(spark):
    split = F.when(F.col("date") < "2022-03-01", "train").otherwise("test").alias("split")
    matrix = spark.createDataFrame(list(made_up()), "date date, horizon_date date, features array<double>, label int").select("*", split, F.lit(1.0).alias("weight"))
    kept = modeling.purged_training_rows(matrix)
    overlap = modeling.split_overlap(matrix).first()
    assert overlap.overlapping_train_rows > 0 and kept.count() == overlap.train_rows - overlap.overlapping_train_rows
    left = kept.select(matrix.columns).union(matrix.where("split = 'test'"))
    assert modeling.split_overlap(left).first().overlapping_train_rows == 0
    assert [round(r[1], 6) for r in kept.groupBy("label").agg(F.sum("weight")).collect()] == [kept.count() / 2] * 2


def test_chosen_penalty_has_the_least_loss(spark, small, fresh_store):
    rows = jobs.tune_logistic_penalty(spark, small).collect()
    assert [r.penalty for r in rows if r.chosen] == [min(rows, key=lambda r: (r.balanced_loss, -r.penalty)).penalty]
    assert len(rows) == 4 and len({(r.scored_rows, r.purged_rows) for r in rows}) == 1


def test_more_penalties_cost_no_more_passes(spark, monkeypatch):
    matrix = spark.createDataFrame(list(made_up()), "date date, horizon_date date, features array<double>, label int")
    passes, sums = [], models._newton_sums
    monkeypatch.setattr(models, "_newton_sums", lambda *given: passes.append(1) or sums(*given))
    models.penalty_losses(matrix, (100.0,), CFG)
    alone = len(passes)
    models.penalty_losses(matrix, (100.0, 100.5, 101.0), CFG)
    assert len(passes) - alone <= alone + 1
