"""Streaming and incremental jobs over the landed tables.

Each job keeps its checkpoint and its outputs in the layer store, in a
folder of its own, and runs the stream with an available-now trigger:
everything landed so far is processed in micro-batches, then the job stops.
Run it again (or on a schedule) and it resumes from its checkpoint,
processing only what landed since.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downside.config import DEFAULT, FEATURE_COLUMNS, PRICE_FEATURE_COLUMNS, RiskConfig
from downside.functions.columns import is_finite_value
from downside.operators import market, models, series
from downside.operators.joins import anti_join_keys, semi_join_keys
from downside.operators.staging import keyed_rows, stage_prices
from downside.plans import context, ingest
from downside.sources import load_files, tables
from downside.sources.store import input_bytes
from downside.streaming.buckets import TickerBuckets, bucket_of, path_exists

ALERT_COLUMNS = ("date", "ticker", "adj_close", "vol_30", "price_to_ma200", "drawdown")
SCORE_COLUMNS = ("date", "ticker", "risk_prob", "risk_pred")


FILES_CONF = "spark.downside.filesPerBatch"
"""Setting: most landed files that one micro-batch takes (1,000 if unset)."""

BUCKET_BYTES = 1 << 30
"""Landed bytes for each ticker bucket when a job's tables are first laid out."""


def _root(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{context.layer_store(spark, tables_dir).root}/streams/{name}"


def _landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A file stream of the landed table ``name``, files taken oldest first."""
    return (
        spark.readStream.schema(tables.SCHEMAS[name])
        .option("maxFilesPerTrigger", int(spark.conf.get(FILES_CONF, "1000")))
        .parquet(tables.table_path(tables_dir, name) + "*")
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):  # nothing has landed yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# -- stateless streams into exactly-once file sinks ------------------------------


def stream_stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage raw prices as files land; the file sink's log makes each row land once."""
    root = _root(spark, tables_dir, "stage_prices")
    staged = stage_prices(_landed(spark, tables_dir, "raw_prices"))
    _run(staged.writeStream.format("parquet").option("path", f"{root}/staged"), f"{root}/checkpoint")
    return _read_sink(spark, f"{root}/staged", tables.PRICES)


def stream_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse CSV lines as they land: good rows to the price table, bad ones to quarantine.

    The stream's own folders hold every landed line once.  What is new in them is then
    added to the raw price table and its quarantine, which batch loads fill too.
    """
    root = _root(spark, tables_dir, "load_files")
    parsed = load_files.parsed_lines(_landed(spark, tables_dir, "load_lines"))
    good = load_files.good_rows(parsed)
    bad = load_files.malformed_rows(parsed)
    _run(good.writeStream.format("parquet").option("path", f"{root}/prices"), f"{root}/checkpoint_prices")
    _run(bad.writeStream.format("parquet").option("path", f"{root}/quarantine"), f"{root}/checkpoint_quarantine")
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("adj_close", T.DoubleType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
        ]
    )
    loaded = _read_sink(spark, f"{root}/prices", schema)
    malformed = _read_sink(spark, f"{root}/quarantine", bad.schema)
    ingest.add_loads(context.ingested_store(spark, tables_dir), loaded, malformed)
    return loaded


# -- keyed state: latest landed value per (date, ticker) -------------------------


def stream_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's latest usable price, restatements applied, as rows land.

    A streaming aggregation keeps the winning landed row per (date, ticker)
    in the state store; each micro-batch emits only the keys it changed,
    and ``foreachBatch`` writes them to a change log under the batch's own
    folder, so a replayed batch overwrites rather than duplicates.  Reading
    takes the newest change per key, then the latest dated usable price per
    ticker.
    """
    root = _root(spark, tables_dir, "latest_prices")
    keyed = keyed_rows(_landed(spark, tables_dir, "raw_prices"))
    winners = keyed.groupBy("date", "ticker").agg(F.max(F.struct("loaded_at", "adj_close", "source_file")).alias("w"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "date", "ticker", "w.adj_close", "w.loaded_at", "w.source_file", F.lit(batch_id).alias("batch_id")
        ).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    _run(winners.writeStream.outputMode("update").foreachBatch(write_changes), f"{root}/checkpoint")
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], "ticker string, date date, adj_close double, loaded_at timestamp_ntz")
    changes = spark.read.parquet(f"{root}/changes")
    current = changes.groupBy("date", "ticker").agg(
        F.max(F.struct("batch_id", "adj_close", "loaded_at")).alias("c")
    ).select("date", "ticker", "c.adj_close", "c.loaded_at")
    usable = current.where(is_finite_value("adj_close"))
    latest = usable.groupBy("ticker").agg(F.max(F.struct("date", "adj_close", "loaded_at")).alias("l"))
    return latest.select("ticker", "l.date", "l.adj_close", "l.loaded_at")


# -- recompute by bucket and year: features, summary, alerts, scores --------------


def _buckets(spark: SparkSession, tables_dir: str, name: str) -> TickerBuckets:
    landed = input_bytes(spark, tables.table_path(tables_dir, "raw_prices") + "*")
    return TickerBuckets(spark, _root(spark, tables_dir, name), max(1, landed // BUCKET_BYTES))


def _changed_features(buckets: TickerBuckets, first: dict[int, int], cfg: RiskConfig) -> DataFrame:
    """Features of the rows that a batch can change."""
    return series.with_features(buckets.changed_series(first), cfg).where("NOT earlier").select(*PRICE_FEATURE_COLUMNS)


def refresh_feature_buckets(buckets: TickerBuckets, new_rows: DataFrame, batch: str, cfg: RiskConfig = DEFAULT) -> dict[int, int]:
    """Append ``new_rows`` to the history and recompute the features that they can change."""
    first = buckets.append(new_rows.select(*tables.RAW_PRICES.fieldNames()), batch)
    if first:
        buckets.rewrite("features", _changed_features(buckets, first, cfg), first)
    return first


class _Run(NamedTuple):
    """A run of the incremental refresh: what was taken before it, up to when it takes rows, and whether it is done."""

    number: int
    after: dt.datetime | None
    files: str | None
    upto: dt.datetime
    finished: bool


_RUN = "number long, after timestamp_ntz, files string, upto timestamp_ntz, finished boolean"


def incremental_feature_refresh(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Fold raw rows landed since the last run into the stored feature table.

    A run takes all rows of input files that no earlier run has seen, whatever
    their ``loaded_at``, and rows of known files that landed later than all rows taken
    so far.  It first notes what it is about to take, then adds those rows and
    recomputes the years they can change, then notes that it is done.  A run
    that finds an unfinished one redoes that, replacing what it wrote, and
    takes what has landed since as a run of its own; a run with nothing new
    changes nothing.
    """
    buckets = _buckets(spark, tables_dir, "features_by_run")
    store = context.layer_store(spark, tables_dir)
    raw = tables.raw_prices(spark, tables_dir).select("*", F.col("_metadata.file_path").alias("input_file"))
    log, seen = "features_runs", "features_seen_files"

    def landed(after: dt.datetime | None, files: str | None) -> DataFrame:
        if files is None:
            return raw
        known = store.read(seen, files)
        later = semi_join_keys(raw, F.col("input_file"), known, "input_file").where(F.col("loaded_at") > _zoneless(after))
        return anti_join_keys(raw, F.col("input_file"), known, "input_file").unionByName(later)

    def take(run: _Run) -> _Run:
        store.replace(spark.createDataFrame([run], _RUN), log)
        rows = landed(run.after, run.files).where(F.col("loaded_at") <= _zoneless(run.upto))
        refresh_feature_buckets(buckets, rows, f"{run.number:09d}", cfg)
        files = store.replace(raw.select("input_file").distinct(), seen)
        done = run._replace(after=max(run.upto, run.after or run.upto), files=files, finished=True)
        store.replace(spark.createDataFrame([done], _RUN), log)
        return done

    last = _Run(*store.read(log).first()) if store.current_version(log) else None
    if last and not last.finished:
        last = take(last)
    after, files = (last.after, last.files) if last else (None, None)
    newest = landed(after, files).agg(F.max("loaded_at")).first()[0]
    if newest is not None:
        take(_Run(last.number + 1 if last else 1, after, files, newest, False))
    return buckets.read("features", _feature_schema()).select(*PRICE_FEATURE_COLUMNS)


def _zoneless(value: dt.datetime) -> Column:
    # From the wall-clock text, so the session zone never shifts it.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _feature_schema() -> T.StructType:
    fields = [T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ("adj_close",) + FEATURE_COLUMNS]
    return T.StructType(fields)


def _stream_buckets(spark: SparkSession, tables_dir: str, name: str, on_batch) -> TickerBuckets:
    buckets = _buckets(spark, tables_dir, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = buckets.append(batch, f"b{batch_id:09d}")
        if first:
            on_batch(buckets, first)

    _run(_landed(spark, tables_dir, "raw_prices").writeStream.foreachBatch(handle), f"{buckets.root}/checkpoint")
    return buckets


def stream_market_summary(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Keep the per-date market summary current as rows land, late rows included.

    A new row can change its ticker's later rows only.  Each micro-batch
    recomputes the features of its own ticker buckets from the earliest year it
    brings on, and keeps nothing of them but each bucket's share of every date's
    figures.  The summary of those years then comes from all buckets' shares.
    """
    summary_path = f"{_root(spark, tables_dir, 'market_summary')}/summary"

    def on_batch(buckets: TickerBuckets, first: dict[int, int]) -> None:
        changed = _changed_features(buckets, first, cfg).withColumn("bucket", bucket_of(F.col("ticker"), buckets.buckets))
        buckets.rewrite("shares", market.metric_parts(changed, "bucket"), first)
        shares = buckets.read("shares", since=min(first.values()))
        summary = market.market_summary(market.metrics_of_parts(shares), cfg)
        (
            summary.withColumn("year", F.year("date"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(summary_path)
        )

    _stream_buckets(spark, tables_dir, "market_summary", on_batch)
    if not path_exists(spark, summary_path):
        return market.market_summary(market.market_metrics(spark.createDataFrame([], _feature_schema())), cfg)
    return spark.read.parquet(summary_path).select(*market.SUMMARY_COLUMNS)


def stream_risk_alerts(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Alerts where a stock's signal turns risk-off; late rows retract or add alerts.

    Each micro-batch recomputes the signals that its rows can change and
    replaces the alerts of those years, so an alert made untrue by a late row
    disappears and a replayed batch cannot duplicate one.
    """

    def on_batch(buckets: TickerBuckets, first: dict[int, int]) -> None:
        features = series.with_features(buckets.changed_series(first), cfg)
        signals = series.with_signals(features, cfg, highest="highest")
        buckets.rewrite("alerts", risk_off_alerts(signals, ~F.col("earlier")), first)

    buckets = _stream_buckets(spark, tables_dir, "risk_alerts", on_batch)
    schema = T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ALERT_COLUMNS[2:]]
    )
    return buckets.read("alerts", schema)


def risk_off_alerts(signals: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Rows whose signal is risk-off while the previous row's is not (or there is none).

    With ``wanted``, only the rows for which it holds.
    """
    prev = F.lag("risk_signal").over(series.ticker_window())
    flagged = signals.withColumn("_prev", prev)
    return flagged.where(
        (F.lit(True) if wanted is None else wanted)
        & F.col("date").isNotNull()
        & F.col("ticker").isNotNull()
        & (F.col("risk_signal") == "risk_off")
        & (F.col("_prev").isNull() | (F.col("_prev") != "risk_off"))
    ).select(*ALERT_COLUMNS)


def stream_risk_scoring(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Score every complete feature row with a fixed logistic model as rows land.

    The model is fitted once on the training matrix and its coefficients are
    stored; later runs and restarts reuse them.  Each micro-batch re-scores
    the rows that it can change and replaces the scores of those years.
    """
    from downside.plans import models as model_jobs

    store = context.layer_store(spark, tables_dir)
    name = "stream_scoring_model"
    if store.current_version(name) is None:
        store.replace(model_jobs.fit_logistic_coefficients(spark, tables_dir, cfg), name)
    coef = {r["term"]: r["coefficient"] for r in store.read(name).collect()}
    fit = models.LogisticFit(tuple(coef[t] for t in cfg.features), coef["intercept"], cfg.features)

    def on_batch(buckets: TickerBuckets, first: dict[int, int]) -> None:
        feats = _changed_features(buckets, first, cfg)
        complete = F.col("date").isNotNull() & F.col("ticker").isNotNull()
        for c in cfg.features:
            complete = complete & is_finite_value(c)
        rows = feats.where(complete).select("date", "ticker", F.array(*cfg.features).alias("features"))
        buckets.rewrite("scores", models.score_logistic(rows, fit, cfg).select(*SCORE_COLUMNS), first)

    buckets = _stream_buckets(spark, tables_dir, "risk_scoring", on_batch)
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("risk_prob", T.DoubleType()),
            T.StructField("risk_pred", T.IntegerType()),
        ]
    )
    return buckets.read("scores", schema)
