"""Report jobs over the risk layers, each reading the raw price table.

Every job derives what it needs from ``raw_prices`` through the same staged
panel as the layer jobs, so a report always agrees with the layers built
from the same input, and Catalyst prunes the panel to the columns the
report reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downside.config import DEFAULT, RiskConfig
from downside.operators import analytics as A
from downside.operators import comovement, market, quality, series, volatility
from downside.plans import context
from downside.session import ship_library
from downside.sources import pages, tables


def _signals(spark: SparkSession, tables_dir: str, cfg: RiskConfig) -> DataFrame:
    return context.signals(spark, tables_dir, cfg)


def _summary(spark: SparkSession, tables_dir: str, cfg: RiskConfig) -> DataFrame:
    return market.market_summary(market.market_metrics(context.features(spark, tables_dir, cfg)), cfg)


def event_rate_by_regime(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Risk-event base rate per (volatility regime, trend regime)."""
    return A.event_rate_by_regime_panel(context.panel(spark, tables_dir, cfg))


def label_base_rate_by_year(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Labelled rows, events and event rate of the model dataset per year."""
    return A.label_base_rate_by_year(context.model_dataset(spark, tables_dir, cfg))


def stock_signal_episodes(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Runs of consecutive rows in which a stock keeps one risk signal."""
    return A.signal_episodes(_signals(spark, tables_dir, cfg))


def signal_transitions(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """How often a stock's risk signal moves between values on consecutive rows."""
    return A.signal_transitions(_signals(spark, tables_dir, cfg))


def latest_risk_snapshot(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each stock's most recent risk state."""
    cols = ("ticker", "date", "adj_close", "vol_30", "price_to_ma200", "drawdown", "vol_regime", "trend_regime", "risk_signal")
    return A.latest_rows(_signals(spark, tables_dir, cfg), cols)


def max_drawdown_by_ticker(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each stock's deepest drawdown with its trough and peak dates."""
    return A.max_drawdown_by_ticker(_signals(spark, tables_dir, cfg))


def ticker_year_summary(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per stock and year: first and last price, return, volatility, risk-off days."""
    return A.ticker_year_summary(_signals(spark, tables_dir, cfg))


def regime_time_share_by_ticker(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per stock, the share of rows spent in each risk signal."""
    return A.regime_time_share_by_ticker(_signals(spark, tables_dir, cfg))


def signal_counts_by_date(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per date, stocks in each risk signal and volatility regime."""
    return A.signal_counts_by_date(_signals(spark, tables_dir, cfg))


def drawdown_leaders(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per date, the ten stocks furthest below their running peak."""
    return A.drawdown_leaders(_signals(spark, tables_dir, cfg))


def signal_outcomes(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Event rate and mean forward return per stock risk signal."""
    return A.signal_outcomes_panel(context.panel(spark, tables_dir, cfg))


def market_regime_episodes(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Runs of consecutive dates in one market regime."""
    return A.market_regime_episodes(_summary(spark, tables_dir, cfg))


def market_regime_calendar(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per year, dates in each market regime and trend."""
    return A.market_regime_calendar(_summary(spark, tables_dir, cfg))


def worst_market_days(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The twenty dates with the lowest equal-weight market return."""
    return A.worst_market_days(_summary(spark, tables_dir, cfg))


def market_drawdown(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Equal-weight market index, running peak and drawdown."""
    return A.market_drawdown(market.market_metrics(context.features(spark, tables_dir, cfg)))


def rolling_beta_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock and row, the 60-row beta of its returns to the equal-weight market return."""
    return series.rolling_beta(context.staged(spark, tables_dir))


def sector_risk_breadth(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per date and index sector, members with prices and the share of them in risk-off.

    Only members' prices enter the signal windows; a ticker listed under two
    sectors counts in both.
    """
    sectors = pages.member_sectors(tables.universe_pages(spark, tables_dir))
    members = context.staged(spark, tables_dir).join(sectors, "ticker")
    return A.sector_risk_breadth(series.risk_panel(members, cfg))


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks of more than a week in each ticker's staged history."""
    return A.price_gaps(context.staged(spark, tables_dir))


def return_quantiles_by_date(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per date, approximate 5th, 50th and 95th percentiles of stock returns."""
    return A.return_quantiles_by_date(context.features(spark, tables_dir, cfg))


def var_95_by_ticker(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per stock, approximate 5th percentile of daily returns and the worst return."""
    return A.var_95_by_ticker(context.features(spark, tables_dir, cfg))


def approx_tickers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, staged rows and approximate distinct tickers."""
    return A.approx_tickers_by_year(context.staged(spark, tables_dir))


def market_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter, the mean correlation of all stocks and the share of movement that one factor explains."""
    ship_library(spark)
    clean = quality.clean_prices(context.raw(spark, tables_dir))
    return comovement.market_comovement(series.with_returns(clean))


def clean_market_summary(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The market summary over cleaned prices: one latest value per key, positive and finite.

    Restatements are applied first (the keyed merge), then NaN, zero and
    negative prices are dropped; the feature and market definitions are the
    usual ones, on prices whose keys are already unique and upper-cased.
    """
    from downside.functions.columns import is_finite_value
    from downside.operators.series import price_features
    from downside.operators.staging import upsert_prices
    from pyspark.sql import functions as F

    keyed = upsert_prices(context.raw(spark, tables_dir))
    clean = keyed.where(is_finite_value("adj_close") & (F.col("adj_close") > 0)).select("date", "ticker", "adj_close")
    return market.market_summary(market.market_metrics(price_features(clean, cfg)), cfg)


def survivorship_bias_by_year(spark: SparkSession, tables_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per year, returns and risk events of today's index members against those of the members at the time."""
    labels = series.risk_labels(quality.clean_prices(context.raw(spark, tables_dir)), cfg)
    return A.survivorship_bias(labels, pages.membership_history(tables.universe_pages(spark, tables_dir)))


def forecast_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock, the volatility that a model fitted to its own clean returns expects next."""
    ship_library(spark)
    return volatility.volatility_forecasts(quality.clean_prices(context.raw(spark, tables_dir)))
