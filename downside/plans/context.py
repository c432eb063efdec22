"""Shared inputs of the jobs: landed tables, the staged panel and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downside.config import DEFAULT, RiskConfig
from downside.operators import series
from downside.operators.staging import stage_prices
from downside.session import store_root
from downside.sources import tables
from downside.sources.store import LayerStore, folder_slug


def layer_store(spark: SparkSession, tables_dir: str) -> LayerStore:
    """The store holding the layers derived from ``tables_dir``."""
    return LayerStore(spark, f"{store_root(spark)}/{folder_slug(tables_dir)}")


def ingested_store(spark: SparkSession, tables_dir: str) -> LayerStore:
    """The store of the price table ingested from ``tables_dir`` and of the layers built from it."""
    return LayerStore(spark, f"{layer_store(spark, tables_dir).root}/ingested")


def daily_store(spark: SparkSession, tables_dir: str) -> LayerStore:
    """The store of the scheduled run: rebased prices, their layers, model and scores."""
    return LayerStore(spark, f"{layer_store(spark, tables_dir).root}/daily")


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_prices(spark, tables_dir)


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_prices(raw(spark, tables_dir))


def features(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return series.price_features(staged(spark, tables_dir), cfg)


def signals(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return series.risk_signals(staged(spark, tables_dir), cfg)


def panel(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Features, labels and signals of every staged row, one window pass."""
    return series.risk_panel(staged(spark, tables_dir), cfg)


def model_dataset(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Features paired with known labels on (date, ticker), from one window pass."""
    return series.model_dataset_from_panel(panel(spark, tables_dir, cfg))
