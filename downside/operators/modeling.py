"""Model input preparation and evaluation.

The training matrix keeps complete rows of the model dataset, orders them by
(date, ticker) and marks the newest ``ceil(test_size * n)`` as the test set.
The cut is found without numbering all rows in one place: rows are counted
per date, a running total over the (calendar-bounded) per-date counts finds
the date that straddles the cut, and only that date's rows are numbered by
ticker.  For all others the date decides, so the split needs no copy of the rows.

Evaluation tables (classification report, precision and recall by
threshold, calibration) are single aggregation passes that produce a few
counts, then turn those into rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downside.config import DEFAULT, FEATURE_COLUMNS, RiskConfig

DATASET_COLUMNS = ("date", "ticker", "adj_close") + FEATURE_COLUMNS + ("risk_event",)
MATRIX_COLUMNS = ("date", "ticker", "features", "label", "split", "weight")


def complete_rows(dataset: DataFrame, columns: tuple[str, ...] = DATASET_COLUMNS) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any double column."""
    types = dict(dataset.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return dataset.where(cond)


def split_cut(rows: DataFrame, test_size: float = 0.2) -> tuple[dt.date, int] | None:
    """The date on which the last ceil(test_size * n) rows begin, and how many of its rows come before them.

    None without test rows.
    """
    per_date = rows.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    # One row per date: the running total runs over the trading calendar.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(Window.partitionBy())
    trained = total - F.ceil(total * F.lit(test_size)) - F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    found = per_date.select("date", "_n", trained.alias("_trained")).where(F.col("_trained") < F.col("_n")).orderBy("date").first()
    return (found["date"], max(0, found["_trained"])) if found else None


def whole_dates(rows: DataFrame, cut: dt.date | None) -> DataFrame:
    """Rows of all dates but ``cut``, with ``split``: 'train' before it, 'test' after it; without one, all are 'train'."""
    if cut is None:
        return rows.where(F.col("date").isNotNull()).withColumn("split", F.lit("train"))
    return rows.where(F.col("date") != F.lit(cut)).withColumn("split", F.when(F.col("date") < F.lit(cut), "train").otherwise("test"))


def divided_date(rows: DataFrame, cut: dt.date | None, trained: int = 0) -> DataFrame:
    """The rows of the date ``cut``, with ``split``: the first ``trained`` by ticker are 'train'."""
    # Rows equal in (date, ticker) are interchangeable; the feature values and
    # label break such ties so the cut is the same on every run.
    order = Window.partitionBy("date").orderBy("ticker", "features", "label")
    numbered = rows.where(F.col("date") == F.lit(cut).cast("date")).withColumn("_k", F.row_number().over(order))
    return numbered.withColumn("split", F.when(F.col("_k") <= trained, "train").otherwise("test")).drop("_k")


def chronological_split(rows: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Add ``split`` ('train' or 'test'): the last ceil(test_size * n) rows by (date, ticker) are test."""
    cut = split_cut(rows, test_size) or (None, 0)
    return whole_dates(rows, cut[0]).unionByName(divided_date(rows, *cut))


def class_weights(matrix: DataFrame) -> DataFrame:
    """Per label present among train rows: rows and the balanced weight n / (k * rows)."""
    counts = matrix.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    return counts.select(
        "label",
        "rows",
        (F.sum("rows").over(every) / (F.count(F.lit(1)).over(every) * F.col("rows"))).alias("weight"),
    )


def model_rows(dataset: DataFrame, cfg: RiskConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete dataset rows as (date, ticker, features, label, *keep)."""
    return complete_rows(dataset).select(
        "date",
        "ticker",
        F.array(*[F.col(c).cast("double") for c in cfg.features]).alias("features"),
        F.col("risk_event").cast("int").alias("label"),
        *keep,
    )


def training_matrix(rows: DataFrame, cfg: RiskConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Chronological split and train weights over :func:`model_rows` output.

    ``rows`` is read several times (per-date counts, class counts, the rows
    themselves), so callers pass a stored table rather than a long lineage.
    """
    split = chronological_split(rows, cfg.test_size)
    return weighted(split, class_weights(split)).select(*MATRIX_COLUMNS, *keep)


def weighted(split: DataFrame, weights: DataFrame) -> DataFrame:
    """``split`` with the ``weight`` that :func:`class_weights` gives to its train rows; at most two labels have one."""
    weight = F.lit(None).cast("double")
    for row in weights.collect():
        weight = F.when(F.col("label") == row["label"], F.lit(row["weight"])).otherwise(weight)
    return split.withColumn("weight", F.when(F.col("split") == "train", weight))


# -- evaluation -------------------------------------------------------------------


def predict_at(prob: Column, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return F.when(prob > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def stand_in_score(daily_return: Column) -> Column:
    """A fixed score for checking the evaluation path: clamp(0.5 - 10 * return, 0, 1)."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(0.5) - F.lit(10.0) * daily_return))


def safe_ratio(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def classification_report(scored: DataFrame, actual: str = "label", predicted: str = "risk_pred") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    One aggregation counts the confusion matrix; the five report rows are
    arithmetic on those four counts.  Any 0/0 gives 0.
    """
    a, p = F.col(actual), F.col(predicted)
    cm = scored.agg(
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((a == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((a == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((a == 0) & (p == 0), 1)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = safe_ratio(tp + tn, total)

    def row(label: str, prec: Column, rec: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def weighted(x0: Column, x1: Column) -> Column:
        return safe_ratio(x0 * s0 + x1 * s1, total)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return cm.select(F.inline(rows))


def precision_recall_by_threshold(scored: DataFrame, prob: str = "risk_prob", actual: str = "label") -> DataFrame:
    """Flagged rows, true positives, precision, recall and F1 at cut-offs 0.1 to 0.9."""
    thresholds = [round(k / 10, 1) for k in range(1, 10)]
    pr, a = F.col(prob), F.col(actual)
    aggs = [F.count(F.when(a == 1, 1)).alias("pos")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count(F.when(pr > F.lit(t), 1)).alias(f"f{i}"))
        aggs.append(F.count(F.when((pr > F.lit(t)) & (a == 1), 1)).alias(f"t{i}"))
    counts = scored.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        flagged, tp = F.col(f"f{i}"), F.col(f"t{i}")
        prec, rec = safe_ratio(tp, flagged), safe_ratio(tp, F.col("pos"))
        rows.append(
            F.struct(
                F.lit(t).cast("double").alias("threshold"),
                flagged.cast("long").alias("flagged"),
                tp.cast("long").alias("true_positives"),
                prec.alias("precision"),
                rec.alias("recall"),
                _f1(prec, rec).alias("f1"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def calibration(scored: DataFrame, bins: int = 10, prob: str = "risk_prob", actual: str = "label") -> DataFrame:
    b = F.least(F.floor(F.col(prob) * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(prob).alias("mean_prob"),
        F.avg(F.col(actual).cast("double")).alias("event_rate"),
    )


def predictions_by_date(scored: DataFrame) -> DataFrame:
    return scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count(F.when(F.col("risk_pred") == 1, 1)).alias("flagged"),
        F.avg("risk_prob").alias("mean_prob"),
        F.count(F.when(F.col("label") == 1, 1)).alias("events"),
    )


def prediction_preview(scored: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` test rows in (date, ticker) order: a top-k, not a full sort."""
    first = scored.orderBy("date", "ticker").limit(n)
    return first.select(
        "date",
        "ticker",
        F.col("label").alias("actual"),
        F.col("risk_pred").alias("predicted"),
        F.col("risk_prob").alias("probability"),
    )


def split_overlap(matrix: DataFrame, horizon_date: str = "horizon_date") -> DataFrame:
    """Train rows whose label horizon reaches the first test date."""
    first_test = matrix.where(F.col("split") == "test").agg(F.min("date").alias("first_test_date"))
    counts = matrix.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    )
    overlap = (
        with_one_row(matrix.where(F.col("split") == "train"), first_test)
        .agg(F.count(F.when(F.col(horizon_date) >= F.col("first_test_date"), 1)).alias("overlapping_train_rows"))
    )
    return with_one_row(with_one_row(counts, first_test), overlap).select(
        "train_rows", "test_rows", "first_test_date", "overlapping_train_rows"
    )


def purged_training_rows(matrix: DataFrame, horizon_date: str = "horizon_date") -> DataFrame:
    """Train rows whose label is decided before the first test date, with class weights of their own.

    The others, which :func:`split_overlap` counts, would tell a model about prices of the test period.
    """
    first_test = matrix.where(F.col("split") == "test").agg(F.min("date")).first()[0]
    known = F.coalesce(F.col(horizon_date) < F.lit(first_test).cast("date"), F.lit(True))
    kept = matrix.where((F.col("split") == "train") & known).drop("weight")
    return weighted(kept, class_weights(kept))


def with_one_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df`` (a broadcast lookup)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(single.withColumn("_one", F.lit(1))), "_one").drop("_one")


def ranking_quality(scored: DataFrame, ranges: int = 200) -> DataFrame:
    """How well ``risk_prob`` ranks rows whose ``label`` is 1 above the others, whatever the cut-off.

    One row: ``rows``, ``events``, ``auc`` (the share of pairs of an event and
    a non-event in which the event scores higher, ties counting half; NULL
    without either) and ``average_precision`` (NULL without events).

    Both need every score's place among all others.  Rows of one score are
    counted first.  The scores are then dealt into ranges of like size, running totals
    over the ranges, of which there are ``ranges`` at most, say what lies above each,
    and places within a range are found in parallel.
    """
    event = F.coalesce(F.col("label") == 1, F.lit(False))
    groups = scored.groupBy("risk_prob").agg(F.count("*").alias("rows"), F.count_if(event).alias("events"))
    shares = [k / ranges for k in range(1, ranges)]
    borders = sorted(set(groups.agg(F.percentile_approx("risk_prob", shares)).first()[0] or []))
    above = F.filter(F.array(*map(F.lit, borders)).cast("array<double>"), lambda b: b > F.coalesce("risk_prob", F.lit(float("-inf"))))
    groups = groups.withColumn("range", F.size(above))
    totals = groups.groupBy("range").agg(F.sum("rows").alias("rows"), F.sum("events").alias("events"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    higher = Window.partitionBy("range").orderBy(F.desc("risk_prob")).rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    totals = totals.select("range", before("rows", earlier).alias("_rows"), before("events", earlier).alias("_events"))
    placed = groups.join(F.broadcast(totals), "range").select(
        "rows",
        "events",
        (F.col("_rows") + before("rows", higher)).alias("rows_above"),
        (F.col("_events") + before("events", higher)).cast("double").alias("events_above"),
    )
    others = F.col("rows") - F.col("events")
    precision = (F.col("events_above") + F.col("events")) / (F.col("rows_above") + F.col("rows"))
    return placed.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.try_divide(F.sum(others * (F.col("events_above") + F.col("events") / 2)), F.sum("events").cast("double") * F.sum(others)).alias("auc"),
        F.try_divide(F.sum(F.col("events") * precision), F.sum("events")).alias("average_precision"),
    )
