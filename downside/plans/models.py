"""Model jobs: training matrix, class weights, logistic and forest models, evaluation.

The rows of the training matrix are written to the layer store once and read
back, so the fit, the scoring and the reports all scan one stored table
instead of recomputing the feature windows, and a lost executor costs a
re-read rather than a recomputation.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downside.config import DEFAULT, PRICE_FEATURE_COLUMNS, RiskConfig
from downside.functions.columns import is_finite_value
from downside.operators import analytics, explain, modeling, models, quality
from downside.operators.forest import Forest, read_forest
from downside.operators.series import paired_with_labels, risk_panel
from downside.plans import context
from downside.session import ship_library
from downside.sources import tables
from downside.sources.store import LayerStore, input_fingerprint

PREDICTION_COLUMNS = ("date", "ticker", "risk_prob", "risk_pred")


def _raw_digest(spark: SparkSession, tables_dir: str, cfg: RiskConfig) -> str:
    return input_fingerprint(spark, tables.table_path(tables_dir, "raw_prices"), extra=repr(cfg))


def _dataset_with_horizon(spark: SparkSession, tables_dir: str, cfg: RiskConfig) -> DataFrame:
    """The model dataset with each row's label horizon date, from one window pass."""
    p = risk_panel(context.staged(spark, tables_dir), cfg)
    paired = paired_with_labels(p, ("risk_event", "horizon_date"))
    return paired.select(*PRICE_FEATURE_COLUMNS, "risk_event", "horizon_date")


def stored_matrix(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The training matrix (with each row's label horizon date), stored and read back.

    The stored matrix is keyed by a digest of the raw files and the
    configuration: model jobs over unchanged input share one build, and a
    changed input rebuilds it.
    """
    store = context.layer_store(spark, tables_dir)
    digest = _raw_digest(spark, tables_dir, cfg)
    keep = ("horizon_date",)
    if not store.done_for("class_weights", digest):
        if not store.done_for("model_rows", digest):
            store.replace_once(modeling.model_rows(_dataset_with_horizon(spark, tables_dir, cfg), cfg, keep=keep), "model_rows", digest)
        rows = store.read("model_rows")
        store.replace_once(modeling.divided_date(rows, *(modeling.split_cut(rows, cfg.test_size) or (None, 0))), "divided_date", digest)
        store.replace_once(modeling.class_weights(_stored_split(store)), "class_weights", digest)
    return modeling.weighted(_stored_split(store), store.read("class_weights")).select(*modeling.MATRIX_COLUMNS, *keep)


def _stored_split(store: LayerStore) -> DataFrame:
    """The stored model rows with their split; only the rows of the date that it divides are stored with it."""
    divided = store.read("divided_date")
    cut = divided.select("date").first()
    return modeling.whole_dates(store.read("model_rows"), cut and cut[0]).unionByName(divided)


def training_matrix(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Complete rows, nine-feature array, label, chronological split and class weights."""
    return stored_matrix(spark, tables_dir, cfg).select(*modeling.MATRIX_COLUMNS)


def balanced_class_weights(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per label, the balanced weight computed on training rows only."""
    return modeling.class_weights(stored_matrix(spark, tables_dir, cfg))


def split_overlap_report(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Training rows whose ten-row label horizon reaches into the test period."""
    return modeling.split_overlap(stored_matrix(spark, tables_dir, cfg))


def feature_summary_by_year(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per year and model feature: count, mean, spread and range."""
    return analytics.feature_summary_by_year(stored_matrix(spark, tables_dir, cfg), cfg.features)


def _train(matrix: DataFrame) -> DataFrame:
    return matrix.where(F.col("split") == "train")


def _test(matrix: DataFrame) -> DataFrame:
    return matrix.where(F.col("split") == "test")


def fit_logistic_coefficients(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression, one row per term.

    The fit is stored under the digest of its input, and all jobs that score
    with it share it.
    """
    store = context.layer_store(spark, tables_dir)
    digest = _raw_digest(spark, tables_dir, cfg)
    if not store.done_for("logistic_model", digest):
        fit = models.fit_logistic(_train(stored_matrix(spark, tables_dir, cfg)), cfg)
        store.replace_once(models.coefficient_rows(spark, fit), "logistic_model", digest)
    return store.read("logistic_model")


def logistic_model(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> models.LogisticFit:
    """The stored logistic fit of the current input, made where it is missing."""
    return models.fit_from_rows(fit_logistic_coefficients(spark, tables_dir, cfg), cfg)


def _forest_folder(spark: SparkSession, tables_dir: str, cfg: RiskConfig) -> str:
    """Where the forest of the current input is stored, made where it is missing."""

    def write(folder: str) -> None:
        models.fit_forest(_train(stored_matrix(spark, tables_dir, cfg)), cfg).table(spark).write.parquet(f"{folder}/data")

    return context.layer_store(spark, tables_dir).keep_once("forest_model", _raw_digest(spark, tables_dir, cfg), write)


def forest_model(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> Forest:
    """The stored forest of the current input, made where it is missing."""
    return read_forest(spark.read.parquet(f"{_forest_folder(spark, tables_dir, cfg)}/data"))


def forest_feature_importance(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per model feature, how much of the forest's fall in impurity its splits bring."""
    found = models.forest_importance(forest_model(spark, tables_dir, cfg), cfg)
    return spark.createDataFrame(found, "feature string, importance double")


def walk_forward_validation(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per year, precision and recall of a logistic model that saw only earlier prices."""
    return models.walk_forward(stored_matrix(spark, tables_dir, cfg), cfg)


def backtest_risk_avoidance(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per date, what holding every stock gained, and what leaving out stocks flagged by signal or model would have.

    Each year's model knows earlier prices alone, so the test begins with the first year that has one.
    """
    store = context.layer_store(spark, tables_dir)
    digest = _raw_digest(spark, tables_dir, cfg)
    if not store.done_for("clean_panel", digest):
        store.replace_once(risk_panel(quality.clean_prices(context.raw(spark, tables_dir)), cfg), "clean_panel", digest)
    panel = store.read("clean_panel")
    dataset = paired_with_labels(panel, ("risk_event", "horizon_date"))
    taught = modeling.model_rows(dataset, cfg, keep=("horizon_date",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = models.yearly_models(taught, cfg)
    finally:
        taught.unpersist()
    rows = panel.select(
        "date", "ticker", "daily_return", F.year("date").alias("year"),
        (F.col("risk_signal") == "risk_off").alias("signal_flag"),
        F.array(*[F.when(is_finite_value(c), F.col(c)) for c in cfg.features]).alias("features"),
    )
    flagged = models.flagged_by_year(rows, fits, cfg, how="left").withColumnRenamed("flagged", "model_flag")
    first = fits.agg(F.min("year")).first()[0]
    return analytics.avoidance_backtest(flagged, first)


def _store_predictions(spark: SparkSession, tables_dir: str, scored: DataFrame) -> DataFrame:
    """Replace the predictions table; store its classification report and preview beside it."""
    store = context.layer_store(spark, tables_dir)
    kept = store.replace_and_read(scored.select(*PREDICTION_COLUMNS, "label"), "scored_test_rows")
    store.replace(modeling.classification_report(kept), "prediction_report")
    store.replace(modeling.prediction_preview(kept), "prediction_preview")
    return store.replace_and_read(kept.select(*PREDICTION_COLUMNS), "predictions")


def logistic_test_scores(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return models.score_logistic(_test(stored_matrix(spark, tables_dir, cfg)), logistic_model(spark, tables_dir, cfg), cfg)


def forest_test_scores(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return models.score_forest(_test(stored_matrix(spark, tables_dir, cfg)), forest_model(spark, tables_dir, cfg), cfg)


def train_logistic_risk_model(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Train the logistic model, score the newest 20% of rows, store predictions and report."""
    return _store_predictions(spark, tables_dir, logistic_test_scores(spark, tables_dir, cfg))


def train_forest_risk_model(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Train the random forest, score the newest 20% of rows, store predictions and report."""
    return _store_predictions(spark, tables_dir, forest_test_scores(spark, tables_dir, cfg))


def compare_risk_models(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Classification reports of both models on the same train and test rows."""
    scores = {"logistic": logistic_test_scores, "forest": forest_test_scores}
    reports = [
        modeling.classification_report(score(spark, tables_dir, cfg)).select(F.lit(name).alias("model"), "*")
        for name, score in scores.items()
    ]
    return reports[0].unionByName(reports[1])


PENALTIES = (0.01, 1.0, 100.0, 10000.0)


def tune_logistic_penalty(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Choose the logistic model's penalty on earlier years, then score the test rows with a model that knows none of their prices.

    Only train rows take part in the choice.  The final fit leaves out those
    whose labels reach into the test period; its predictions and report are stored.
    """
    matrix = stored_matrix(spark, tables_dir, cfg)
    losses = models.penalty_losses(_train(matrix), PENALTIES, cfg)
    chosen = min(losses, key=lambda p: (losses[p][1] is None, losses[p][1] or 0.0, -p))
    final = replace(cfg, logistic_c=1 / chosen)
    fit = models.fit_logistic(modeling.purged_training_rows(matrix), final)
    _store_predictions(spark, tables_dir, models.score_logistic(_test(matrix), fit, final))
    purged = modeling.split_overlap(matrix).first()["overlapping_train_rows"]
    rows = [(penalty, scored, loss, penalty == chosen, purged) for penalty, (scored, loss) in losses.items()]
    return spark.createDataFrame(rows, "penalty double, scored_rows long, balanced_loss double, chosen boolean, purged_rows long")


def model_ranking_quality(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """ROC area and average precision of both models on the test rows, whatever the alert threshold."""
    store = context.layer_store(spark, tables_dir)
    found = []
    for name, score in (("logistic", logistic_test_scores), ("forest", forest_test_scores)):
        scored = store.replace_and_read(score(spark, tables_dir, cfg).select("risk_prob", "label"), f"{name}_test_scores")
        figures = modeling.ranking_quality(scored)
        found.append(figures.select("rows", "events", *[F.col(c).alias(f"{name}_{c}") for c in ("auc", "average_precision")]))
    both = modeling.with_one_row(found[0].withColumnRenamed("rows", "test_rows"), found[1].drop("rows", "events"))
    return both.select("test_rows", "events", "logistic_auc", "logistic_average_precision", "forest_auc", "forest_average_precision")


def latest_complete_rows(features: DataFrame, cfg: RiskConfig) -> DataFrame:
    """``date``, ``ticker`` and ``features`` of each ticker's newest rows with all model features.

    The latest date per ticker is a whole-partition maximum over the feature
    window's own partitioning, so no new shuffle is needed.
    """
    complete = F.col("date").isNotNull()
    for c in cfg.features:
        complete = complete & is_finite_value(c)
    last = F.max("date").over(Window.partitionBy("ticker"))
    latest = features.where(complete).withColumn("_last", last).where(F.col("date") == F.col("_last"))
    return latest.select("date", "ticker", F.array(*[F.col(c) for c in cfg.features]).alias("features"))


def score_latest_risk(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Score each ticker's newest complete feature row with the fitted logistic model.

    Rows too recent to carry a label are scored too; that is the point of a live score.
    """
    latest = latest_complete_rows(context.features(spark, tables_dir, cfg), cfg)
    return models.score_logistic(latest, logistic_model(spark, tables_dir, cfg), cfg).select(*PREDICTION_COLUMNS)


def explain_forest_scores(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """How much each feature raises or lowers the forest's risk score of every stock's newest complete row."""
    ship_library(spark)
    nodes = spark.read.parquet(f"{_forest_folder(spark, tables_dir, cfg)}/data")
    latest = latest_complete_rows(context.features(spark, tables_dir, cfg), cfg).where(F.col("ticker").isNotNull())
    scored = models.score_forest(latest, forest_model(spark, tables_dir, cfg), cfg)
    return explain.explain_scores(scored, explain.forest_leaves(nodes, len(cfg.features)), cfg.features)


# -- evaluation of a fixed stand-in score -----------------------------------------


def _stand_in(spark: SparkSession, tables_dir: str, cfg: RiskConfig) -> DataFrame:
    test = _test(stored_matrix(spark, tables_dir, cfg))
    prob = modeling.stand_in_score(F.col("features")[0])
    return test.select("date", "ticker", "label", prob.alias("risk_prob")).withColumn(
        "risk_pred", modeling.predict_at(F.col("risk_prob"), cfg.prediction_threshold)
    )


def threshold_predictions(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """0/1 predictions at a strict 0.5 cut of a fixed stand-in score, per test row."""
    return _stand_in(spark, tables_dir, cfg).select(*PREDICTION_COLUMNS)


def classification_report(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per-class precision, recall, F1, support and averages of the stand-in predictions."""
    return modeling.classification_report(_stand_in(spark, tables_dir, cfg))


def prediction_preview(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The first ten test rows in (date, ticker) order with label, prediction and probability."""
    return modeling.prediction_preview(_stand_in(spark, tables_dir, cfg))


def precision_recall_by_threshold(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Precision and recall of the stand-in score at cut-offs 0.1 to 0.9."""
    return modeling.precision_recall_by_threshold(_stand_in(spark, tables_dir, cfg))


# -- evaluation of the logistic model ---------------------------------------------


def predictions_by_date(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per test date: stocks, stocks flagged, mean risk probability and events."""
    return modeling.predictions_by_date(logistic_test_scores(spark, tables_dir, cfg))


def model_calibration(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Logistic probabilities against observed event rates in ten bins."""
    return modeling.calibration(logistic_test_scores(spark, tables_dir, cfg))
