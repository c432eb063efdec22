"""Model input, class weights, evaluation tables and the two classifiers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downside.config import RiskConfig
from downside.operators import modeling, models
from downside.plans import context
from downside.plans import models as jobs
from tests.helpers import trading_days

MATRIX = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]
)


def test_chronological_split_eleven_rows(spark):
    days = trading_days(11)
    rows = [(d, "A", [0.0], 0) for d in reversed(days)]
    split = modeling.chronological_split(spark.createDataFrame(rows, MATRIX), 0.2)
    got = {r.date: r.split for r in split.collect()}
    assert [got[d] for d in days] == ["train"] * 8 + ["test"] * 3


def test_split_straddles_one_date(spark):
    d1, d2 = trading_days(2)
    rows = [(d1, t, [0.0], 0) for t in "ABCDEFG"] + [(d2, t, [0.0], 0) for t in "ABC"]
    split = {(r.date, r.ticker): r.split for r in modeling.chronological_split(spark.createDataFrame(rows, MATRIX), 0.2).collect()}
    assert [split[(d1, t)] for t in "ABCDEFG"] == ["train"] * 7
    assert [split[(d2, t)] for t in "ABC"] == ["train", "test", "test"]


def test_matrix_rows_are_stored_once(spark, small, fresh_store):
    matrix = jobs.training_matrix(spark, small)
    store = context.layer_store(spark, small)
    kept = [f for f in matrix.inputFiles() if "v=" in f]
    assert {f.split("/v=")[0].rsplit("/", 1)[1] for f in kept} == {"model_rows", "divided_date"}
    rows, divided = store.read("model_rows").count(), store.read("divided_date")
    assert matrix.count() == rows and divided.select("date").distinct().count() == 1
    assert matrix.where("split = 'test'").count() == -(-rows // 5)
    assert matrix.where("split = 'test'").agg(F.min("date")).first()[0] >= matrix.where("split = 'train'").agg(F.max("date")).first()[0]


def test_balanced_weights_example(spark):
    rows = [(d, "A", [0.0], 0 if i < 8 else 1) for i, d in enumerate(trading_days(10))]
    df = spark.createDataFrame(rows, MATRIX).withColumn("split", F.lit("train"))
    w = {r.label: (r.rows, r.weight) for r in modeling.class_weights(df).collect()}
    assert w == {0: (8, pytest.approx(0.625)), 1: (2, pytest.approx(2.5))}


def _scored(spark, pairs):
    schema = "label int, risk_pred int"
    return spark.createDataFrame(pairs, schema)


def test_classification_report_example(spark):
    pairs = [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)]
    rep = {r.label: r for r in modeling.classification_report(_scored(spark, pairs)).collect()}
    assert rep["0"].precision == pytest.approx(6 / 7) and rep["0"].recall == pytest.approx(0.75)
    assert rep["0"].f1 == pytest.approx(0.8) and rep["0"].support == 8
    assert rep["1"].precision == pytest.approx(1 / 3) and rep["1"].f1 == pytest.approx(0.4)
    assert rep["accuracy"].f1 == pytest.approx(0.7) and rep["accuracy"].support == 10
    assert rep["macro avg"].f1 == pytest.approx(0.6)
    assert rep["weighted avg"].f1 == pytest.approx(0.72)


def test_classification_report_nothing_predicted(spark):
    rep = {r.label: r for r in modeling.classification_report(_scored(spark, [(0, 0), (1, 0)])).collect()}
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1) == (0.0, 0.0, 0.0)


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (0.51,)], "p double")
    assert [r[0] for r in df.select(modeling.predict_at(F.col("p"))).collect()] == [0, 0, 1]


def _synthetic(spark, n=3000, seed=7):
    """Made-up feature rows with a planted signal in the first two features."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 9)) * np.array([0.02, 0.01, 0.01, 0.01, 50, 50, 50, 0.1, 0.1]) + np.array(
        [0, 0.02, 0.02, 0.02, 100, 100, 100, 1, 1]
    )
    z = -2.0 - 60 * x[:, 0] + 80 * (x[:, 1] - 0.02)
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    w = np.where(y == 1, n / (2 * max(y.sum(), 1)), n / (2 * max((1 - y).sum(), 1)))
    days = trading_days(n)
    rows = [(days[i], "S", [float(v) for v in x[i]], int(y[i]), float(w[i])) for i in range(n)]
    schema = "date date, ticker string, features array<double>, label int, weight double"
    return spark.createDataFrame(rows, schema), x, y, w


def _newton(x, y, w, lam=1.0, iters=50):
    X = np.hstack([np.ones((len(x), 1)), x])
    theta = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1]) * lam
    pen[0, 0] = 0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ theta))
        g = X.T @ (w * (p - y)) + pen @ theta
        h = (X * (w * p * (1 - p))[:, None]).T @ X + pen
        step = np.linalg.solve(h, g)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


def test_logistic_matches_newton_solve(spark):
    df, x, y, w = _synthetic(spark)
    fit = models.fit_logistic(df)
    theta = _newton(x, y, w)
    got = np.array([fit.intercept, *fit.coefficients])
    assert np.all(np.abs(got - theta) <= np.maximum(1e-3 * np.abs(theta), 1e-6))
    probs = [r[0] for r in models.score_logistic(df, fit).select("risk_prob").collect()]
    assert min(probs) >= 0 and max(probs) <= 1


def test_forest_is_repeatable_and_finds_the_signal(spark):
    df, _x, y, _w = _synthetic(spark, n=2000)
    cfg = RiskConfig(forest_trees=20, forest_depth=5)
    scored1 = models.score_forest(df, models.fit_forest(df, cfg), cfg)
    scored2 = models.score_forest(df, models.fit_forest(df, cfg), cfg)
    a = sorted((r.date, r.risk_prob) for r in scored1.collect())
    b = sorted((r.date, r.risk_prob) for r in scored2.collect())
    assert a == b
    rep = {r.label: r for r in modeling.classification_report(scored1).collect()}
    assert rep["1"].recall > 0.0
    assert all(0.0 <= p <= 1.0 for _, p in a)


def test_precision_recall_recall_never_rises(spark):
    rows = [(float(p), int(p > 0.45)) for p in np.linspace(0, 1, 41)]
    df = spark.createDataFrame(rows, "risk_prob double, label int")
    out = [r.recall for r in modeling.precision_recall_by_threshold(df).orderBy("threshold").collect()]
    assert out == sorted(out, reverse=True) and len(out) == 9


def test_calibration_puts_one_in_last_bin(spark):
    df = spark.createDataFrame([(1.0, 1), (0.95, 0), (0.05, 0)], "risk_prob double, label int")
    bins = {r.bin: r.rows for r in modeling.calibration(df).collect()}
    assert bins == {9: 2, 0: 1}


def test_dates_are_dates(spark):
    assert isinstance(trading_days(1)[0], dt.date)
