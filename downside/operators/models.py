"""Risk classifiers: weighted L2 logistic regression and a random forest.

The logistic model minimises

    sum_i w_i * logloss(y_i, sigmoid(c + b . x_i)) + 0.5 * C^-1 * |b|^2

with the intercept unpenalised.  Newton's method finds the exact minimiser
in a handful of passes: each is one distributed aggregation of the loss, its
gradient and the 10 x 10 Hessian, and only those sums reach the driver.  The
features differ in scale by thousands, which Newton steps do not notice.
The forest is grown in :mod:`downside.operators.forest`.

Scoring a logistic model is a plain column expression over the feature
array, so it runs in generated code with no Python and no vector UDT.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downside.config import DEFAULT, RiskConfig
from downside.functions.columns import sigmoid
from downside.operators.forest import Forest, forest_probability, grow_forest
from downside.operators.modeling import predict_at, safe_ratio


@dataclass(frozen=True)
class LogisticFit:
    coefficients: tuple[float, ...]
    intercept: float
    terms: tuple[str, ...]

    def linear(self, features: str = "features") -> Column:
        z = F.lit(self.intercept)
        for i, b in enumerate(self.coefficients):
            z = z + F.lit(float(b)) * F.col(features)[i]
        return z

    def probability(self, features: str = "features") -> Column:
        return sigmoid(self.linear(features))


def coefficient_rows(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """``fit`` as a table, one row per term."""
    rows = [*zip(fit.terms, fit.coefficients), ("intercept", fit.intercept)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_from_rows(rows: DataFrame, cfg: RiskConfig = DEFAULT) -> LogisticFit:
    """The fit that :func:`coefficient_rows` made a table of."""
    terms = {r["term"]: r["coefficient"] for r in rows.collect()}
    return LogisticFit(tuple(terms[t] for t in cfg.features), terms["intercept"], cfg.features)


def _linear(k: int) -> Column:
    """``theta`` (intercept first) times the ``k`` features."""
    z = F.col("theta")[0]
    for i in range(k):
        z = z + F.col("theta")[i + 1] * F.col("features")[i]
    return z


class _Lesson(NamedTuple):
    """What one of several models learns from: rows usable by its year, weighted by label, and its penalty."""

    year: int
    weights: tuple[float, float]
    penalty: float


def _newton_sums(rows: DataFrame, lessons: list[_Lesson], thetas: np.ndarray) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per model its weighted log-loss, gradient and Hessian at ``thetas``, from one pass over the rows.

    Every row is read once, however many models learn from it, and each task
    adds up its own rows.  A model without rows is left out.
    """
    k = thetas.shape[1]
    taught = [(lesson.year, *lesson.weights) for lesson in lessons]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(taught), 1 + k + k * k))
        for batch in batches:
            usable_from, label, weight = (np.asarray(batch.column(i)) for i in (1, 2, 3))
            order = np.argsort(usable_from, kind="stable")
            x = np.ones((len(order), k))
            x[:, 1:] = np.asarray(batch.column(0).flatten()).reshape(len(order), k - 1)
            x, usable_from, label, weight = x[order], usable_from[order], label[order], weight[order]
            for i, (year, others, events) in enumerate(taught):
                some = slice(np.searchsorted(usable_from, year, "right"))
                y, w = label[some], weight[some] * np.where(label[some] == 1, events, others)
                z = x[some] @ thetas[i]
                small = np.exp(-np.abs(z))
                p = np.where(z < 0, small, 1) / (1 + small)
                sums[i, 0] += w @ (np.maximum(z, 0) - y * z + np.log1p(small))
                sums[i, 1 : k + 1] += (w * (p - y)) @ x[some]
                sums[i, k + 1 :] += ((x[some].T * (w * p * (1 - p))) @ x[some]).ravel()
        found = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(list(sums[found]), pa.list_(pa.float64()))], ["model", "sums"])

    parts = rows.select("features", "usable_from", "label", "weight").mapInArrow(add_up, "model int, sums array<double>")
    totals = parts.select("model", F.posexplode("sums").alias("at", "part")).groupBy("model", "at").agg(F.sum("part"))
    found: dict[int, np.ndarray] = {}
    for model, at, total in totals.collect():  # as many numbers as a model's Hessian has
        found.setdefault(model, np.zeros(1 + k + k * k))[at] = total
    return {i: (float(s[0]), s[1 : k + 1], s[k + 1 :].reshape(k, k)) for i, s in found.items()}


def fit_logistic(train: DataFrame, cfg: RiskConfig = DEFAULT) -> LogisticFit:
    """Fit the weighted, L2-penalised logistic regression on train rows.

    ``train`` has ``features`` (array<double>), ``label`` and ``weight``.  It is
    read several times, so callers pass a stored table rather than a long
    lineage.  Without any rows all coefficients are 0.
    """
    rows = train.select("features", "label", "weight", F.lit(0).alias("usable_from"))
    theta = _minimise(rows, [_Lesson(0, (1.0, 1.0), 1 / cfg.logistic_c)], cfg)[0]
    return LogisticFit(tuple(float(v) for v in theta[1:]), float(theta[0]), cfg.features)


def _minimise(rows: DataFrame, lessons: list[_Lesson], cfg: RiskConfig, tol: float = 1e-12) -> np.ndarray:
    """Coefficients, intercept first, of one logistic model per lesson, fitted side by side.

    Newton's method; a step that raises a model's loss is halved.
    """
    ridge = np.diag([0.0] + [1.0] * len(cfg.features))
    theta, step = np.zeros((2, len(lessons), len(ridge)))
    best, moving = np.full(len(lessons), np.inf), list(range(len(lessons)))
    for _ in range(cfg.logistic_max_iter):
        if not moving:
            break
        sums = _newton_sums(rows, [lessons[i] for i in moving], theta[moving])
        still = []
        for i, (loss, gradient, hessian) in ((moving[at], found) for at, found in sorted(sums.items())):
            penalty = lessons[i].penalty * ridge
            loss += 0.5 * theta[i] @ penalty @ theta[i]
            if loss > best[i] * (1 + 1e-9):
                step[i] /= 2
                theta[i] += step[i]
                still.append(i)
                continue
            best[i], gradient = loss, gradient + penalty @ theta[i]
            step[i] = np.linalg.lstsq(hessian + penalty, gradient, rcond=1e-15)[0]
            theta[i] -= step[i]
            # About twice the fall in loss that this step brings.
            if gradient @ step[i] > tol * loss:
                still.append(i)
        moving = still
    return theta


def score_logistic(rows: DataFrame, fit: LogisticFit, cfg: RiskConfig = DEFAULT) -> DataFrame:
    prob = fit.probability()
    return rows.withColumn("risk_prob", prob).withColumn("risk_pred", predict_at(F.col("risk_prob"), cfg.prediction_threshold))


def fit_forest(train: DataFrame, cfg: RiskConfig = DEFAULT, trees: int | None = None) -> Forest:
    """Weighted random forest: Gini, bootstrap, sqrt(9) = 3 features per split, fixed seed.

    The same data, in as many shuffle partitions, always gives the same forest.
    """
    return grow_forest(train, len(cfg.features), trees or cfg.forest_trees, cfg.forest_depth, cfg.forest_min_leaf, cfg.forest_seed)


def score_forest(rows: DataFrame, model: Forest, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return forest_probability(rows, model).withColumn("risk_pred", predict_at(F.col("risk_prob"), cfg.prediction_threshold))


def forest_importance(model: Forest, cfg: RiskConfig = DEFAULT) -> list[tuple[str, float]]:
    """(feature, importance) of every model feature; features that no tree splits on have 0.

    The importance is the weighted fall in Gini impurity over a feature's
    splits, as a share of its tree's total, averaged over the trees.
    """
    return list(zip(cfg.features, model.importance(len(cfg.features)).tolist()))


def _by_year(matrix: DataFrame) -> DataFrame:
    """Features and labels with their year, and the first year whose model may learn from them."""
    year = F.year("date")
    usable_from = F.when(F.col("horizon_date").isNotNull(), F.greatest(year, F.year("horizon_date")) + 1)
    return matrix.select("features", "label", year.alias("year"), usable_from.alias("usable_from"), F.lit(1.0).alias("weight"))


def _balanced_years(rows: DataFrame) -> dict[int, tuple[int, tuple[float, float]]]:
    """Number of training rows and balanced weights of both labels, for years with both labels before them."""
    # At most one row per year, horizon year and label.
    counts = rows.groupBy("year", "usable_from", "label").count().collect()
    found = {}
    for y in sorted({c["year"] for c in counts}):
        taught = [c for c in counts if c["usable_from"] is not None and c["usable_from"] <= y]
        n = [sum(c["count"] for c in taught if c["label"] == label) for label in (0, 1)]
        if min(n) > 0:
            found[y] = sum(n), (sum(n) / (2 * n[0]), sum(n) / (2 * n[1]))
    return found


def penalty_losses(train: DataFrame, penalties: Sequence[float], cfg: RiskConfig = DEFAULT) -> dict[float, tuple[int, float | None]]:
    """For each penalty strength, the rows scored and their balanced loss in a walk through the years.

    As in :func:`walk_forward`, a year's rows are scored by a model that saw only
    earlier prices.  The balanced loss is the mean of the log losses of rows with and
    without an event, so that rare events count as much as all others.  The models
    of all years and penalties are fitted together.
    """
    rows = _by_year(train)
    years = _balanced_years(rows)
    lessons = [_Lesson(y, weights, float(p)) for p in penalties for y, (_, weights) in years.items()]
    thetas = _minimise(rows.where("usable_from IS NOT NULL"), lessons, cfg)
    fits = [(lesson.penalty, lesson.year, theta.tolist()) for lesson, theta in zip(lessons, thetas)]
    fits = rows.sparkSession.createDataFrame(fits, "penalty double, year int, theta array<double>")
    away = F.when(F.col("label") == 1, -_linear(len(cfg.features))).otherwise(_linear(len(cfg.features)))
    loss = F.greatest(away, F.lit(0.0)) + F.log1p(F.exp(-F.abs(away)))  # -ln of the label's probability
    scored = rows.join(F.broadcast(fits), "year").select("penalty", "label", loss.alias("loss"))
    means = [F.avg(F.when(F.col("label") == label, F.col("loss"))) for label in (0, 1)]
    found = scored.groupBy("penalty").agg(F.count("*"), (means[0] + means[1]) / 2).collect()
    return dict.fromkeys(map(float, penalties), (0, None)) | {row[0]: (row[1], row[2]) for row in found}


def yearly_models(matrix: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One logistic model per calendar year, fitted on earlier prices alone: ``year``, ``train_rows``, ``theta``.

    ``matrix`` has ``date``, ``horizon_date`` (of the price that decides the
    label), ``features`` and ``label``, and is read several times.  A row teaches the models of all years
    after both dates; without a horizon date it teaches none.  All years'
    models are fitted together, in the same few passes over the rows.
    """
    rows = _by_year(matrix)
    years = _balanced_years(rows)
    lessons = [_Lesson(y, weights, 1 / cfg.logistic_c) for y, (_, weights) in years.items()]
    thetas = _minimise(rows.where("usable_from IS NOT NULL"), lessons, cfg)
    fits = [(y, years[y][0], theta.tolist()) for y, theta in zip(years, thetas)]
    return matrix.sparkSession.createDataFrame(fits, "year int, train_rows long, theta array<double>")


def flagged_by_year(rows: DataFrame, fits: DataFrame, cfg: RiskConfig = DEFAULT, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their ``year``'s model and whether it expects an event."""
    flagged = sigmoid(_linear(len(cfg.features))) > F.lit(cfg.prediction_threshold)
    return rows.join(F.broadcast(fits), "year", how).withColumn("flagged", flagged)


def walk_forward(matrix: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per calendar year, how a model fitted on earlier prices alone does on that year's rows.

    Takes what :func:`yearly_models` takes.
    """
    scored = flagged_by_year(_by_year(matrix), yearly_models(matrix, cfg), cfg)
    event, flagged = F.col("label") == 1, F.col("flagged")
    totals = scored.groupBy("year", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(event).alias("events"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(event & flagged).alias("true_positives"),
    )
    return totals.withColumns(
        {
            "precision": safe_ratio(F.col("true_positives"), F.col("flagged")),
            "recall": safe_ratio(F.col("true_positives"), F.col("events")),
        }
    )
