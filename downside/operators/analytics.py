"""Reports over the stock-signal and market layers.

Per-ticker reports that depend on row order (episodes, transitions, the
latest row) add their window columns to the same ticker window the signals
were computed in, so Spark reuses the one sort and rows that tie on (date,
price) keep the order they had when their features were computed.
Per-date and per-ticker reports are hash aggregates with map-side partial
aggregation.  Whole-market series (one row per trading date) are ordered by
date in a single window; their size is bounded by the trading calendar, not
by the number of stocks or price rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downside.config import FEATURE_COLUMNS
from downside.functions.columns import is_finite_value, ratio_minus_one
from downside.operators.series import key_window as series_key_window
from downside.operators.series import ticker_window

SIGNALS = ("risk_off", "neutral", "risk_on")
VOL_REGIMES = ("high_vol", "normal_vol", "low_vol")


def finite_min(c: str) -> Column:
    """Least non-NaN value; NULL when there is none."""
    return F.min(F.when(~F.isnan(c), F.col(c)))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# -- per-ticker, order dependent ------------------------------------------------


def signal_episodes(panel: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows of a ticker with one risk signal.

    A run starts where the signal differs from the previous row's; a running
    count of starts numbers the runs, and one aggregate per (ticker, run)
    gives its bounds.  Rows with a NULL date sort last, so dropping them
    after numbering leaves every other run intact.
    """
    w = ticker_window()
    starts = F.when(F.lag("risk_signal").over(w).eqNullSafe(F.col("risk_signal")), F.lit(0)).otherwise(F.lit(1))
    runs = panel.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = runs.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    return runs.groupBy("ticker", "_run", "risk_signal").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("rows"),
        finite_min("drawdown").alias("min_drawdown"),
    ).select("ticker", "risk_signal", "start_date", "end_date", "rows", "min_drawdown")


def signal_transitions(panel: DataFrame) -> DataFrame:
    """Counts of consecutive-row signal moves, with their share per origin."""
    prev = F.lag("risk_signal").over(ticker_window())
    pairs = (
        panel.withColumn("from_signal", prev)
        .where(F.col("date").isNotNull() & F.col("ticker").isNotNull() & F.col("from_signal").isNotNull())
        .groupBy("from_signal", F.col("risk_signal").alias("to_signal"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    # At most nine (from, to) rows reach this window.
    total = F.sum("transitions").over(Window.partitionBy("from_signal"))
    return pairs.withColumn("share", F.col("transitions") / total)


def latest_rows(panel: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each ticker's last dated row in window order."""
    w = ticker_window()
    nxt = F.lead("date").over(w)
    return (
        panel.withColumn("_next_date", nxt)
        .where(F.col("date").isNotNull() & F.col("ticker").isNotNull() & F.col("_next_date").isNull())
        .select(*columns)
    )


def max_drawdown_by_ticker(signals: DataFrame) -> DataFrame:
    """Deepest drawdown per ticker, its trough date and the peak it fell from.

    Each row carries the latest date on which its running peak was the price:
    its own date if that day has such a row, else that of the last row that
    stood at its peak.  The trough is then one ``min`` per ticker.
    """
    upto = ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_peak = F.max(F.when(F.col("adj_close") == F.col("rolling_peak"), F.col("date"))).over(upto)
    dated = signals.withColumns({"_at_peak": at_peak, "_of_day": F.collect_set("adj_close").over(series_key_window())})
    rows = dated.where(F.col("date").isNotNull() & F.col("ticker").isNotNull() & is_finite_value("drawdown"))
    peak_date = F.when(F.array_contains("_of_day", F.col("rolling_peak")), F.col("date")).otherwise(F.col("_at_peak"))
    trough = F.min(F.struct("drawdown", "date", "rolling_peak", peak_date.alias("peak_date"))).alias("t")
    return rows.groupBy("ticker").agg(trough, F.count(F.lit(1)).alias("rows")).select(
        "ticker",
        F.col("t.drawdown").alias("max_drawdown"),
        F.col("t.date").alias("trough_date"),
        "t.peak_date",
        F.col("t.rolling_peak").alias("peak_price"),
        "rows",
    )


# -- per ticker and year --------------------------------------------------------


def ticker_year_summary(signals: DataFrame) -> DataFrame:
    """Per (ticker, year): first and last price in window order and risk figures."""
    rows = signals.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    order_key = F.struct("date", "adj_close")
    return (
        rows.groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(order_key).alias("_first"),
            F.max(order_key).alias("_last"),
            F.avg("vol_30").alias("mean_vol_30"),
            count_where(F.col("risk_signal") == "risk_off").alias("risk_off_rows"),
            finite_min("drawdown").alias("min_drawdown"),
        )
        .select(
            "ticker",
            "year",
            "rows",
            F.col("_first.adj_close").alias("first_close"),
            F.col("_last.adj_close").alias("last_close"),
            ratio_minus_one("_last.adj_close", "_first.adj_close").alias("year_return"),
            "mean_vol_30",
            "risk_off_rows",
            "min_drawdown",
        )
    )


def regime_time_share_by_ticker(signals: DataFrame) -> DataFrame:
    rows = signals.where(F.col("ticker").isNotNull())
    agg = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_where(F.col("risk_signal") == s).alias(f"_{s}") for s in SIGNALS],
    )
    return agg.select(
        "ticker", "rows", *[(F.col(f"_{s}") / F.col("rows")).alias(f"share_{s}") for s in SIGNALS]
    )


# -- per date -------------------------------------------------------------------


def signal_counts_by_date(signals: DataFrame) -> DataFrame:
    agg = signals.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("stocks"),
        *[count_where(F.col("risk_signal") == s).alias(s) for s in SIGNALS],
        *[count_where(F.col("vol_regime") == v).alias(v) for v in VOL_REGIMES],
    )
    return agg.withColumn("share_risk_off", F.col("risk_off") / F.col("stocks"))


def drawdown_leaders(signals: DataFrame, top: int = 10) -> DataFrame:
    """Per date, the ``top`` rows furthest below their running peak.

    ``row_number() <= top`` over a date window is planned with a group limit
    below the shuffle, so each task sends at most ``top`` rows per date.
    """
    rows = signals.where(F.col("date").isNotNull() & is_finite_value("drawdown"))
    w = Window.partitionBy("date").orderBy(
        F.col("drawdown").asc(), F.col("ticker").asc_nulls_last(), F.col("adj_close").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("date", F.col("rank").cast("int").alias("rank"), "ticker", "drawdown", "adj_close", "rolling_peak")
    )


def return_quantiles_by_date(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th return percentiles across stocks per date.

    ``percentile_approx`` keeps a bounded sketch per (task, date), so a date
    with many stocks never gathers its rows in one place; with this accuracy
    the rank error is at most n / accuracy.
    """
    rows = features.where(F.col("date").isNotNull() & is_finite_value("daily_return"))
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("stocks"), q.alias("_q")).select(
        "date", "stocks", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def var_95_by_ticker(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Historical one-row 95% value at risk per ticker: the 5th return percentile."""
    rows = features.where(F.col("ticker").isNotNull() & is_finite_value("daily_return"))
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("returns"),
        F.percentile_approx("daily_return", 0.05, accuracy).alias("var_95"),
        F.min("daily_return").alias("worst_return"),
    )


def approx_tickers_by_year(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct tickers per year (HyperLogLog++ sketch)."""
    rows = staged.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    return rows.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("ticker", rsd).alias("tickers")
    )


# -- joined label reports -------------------------------------------------------


def sector_risk_breadth(signals: DataFrame) -> DataFrame:
    """Per date and sector: stocks with a price and the share of them in risk-off.

    ``signals`` carries each ticker's ``sectors``.  Rows are first reduced to
    one per ticker and date, where they already lie together.
    """
    stocks = signals.where(F.col("date").isNotNull()).groupBy("ticker", "date").agg(
        F.max(F.when(F.col("risk_signal") == "risk_off", 1).otherwise(0)).alias("off"), F.first("sectors").alias("sectors")
    )
    agg = stocks.select("date", F.explode("sectors").alias("sector"), "off").groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("members"), F.sum("off").alias("risk_off")
    )
    return agg.withColumn("share_risk_off", F.col("risk_off") / F.col("members"))


def event_rate_by_regime_panel(panel: DataFrame) -> DataFrame:
    """Event rate per regime pair from one window pass, without a join.

    Joining signal rows to dataset rows on (date, ticker) pairs each of the
    key's j signal rows with its j * k dataset rows.  Per signal row that is
    j * k rows holding j * e events, where k and e count the key's known
    labels and their events; all three are aggregates over the key window.
    """
    kw = series_key_window(panel)
    known = F.col("future_return_10d").isNotNull()
    stats = panel.withColumns(
        {
            "_j": F.count(F.lit(1)).over(kw),
            "_k": F.count(F.when(known, F.lit(1))).over(kw),
            "_e": F.sum(F.when(known, F.col("risk_event")).otherwise(F.lit(0))).over(kw),
        }
    ).where(F.col("date").isNotNull() & F.col("ticker").isNotNull() & (F.col("_k") > 0))
    agg = stats.groupBy("vol_regime", "trend_regime").agg(
        F.sum(F.col("_j") * F.col("_k")).cast("long").alias("rows"),
        F.sum(F.col("_j") * F.col("_e")).cast("long").alias("events"),
    )
    return agg.withColumn("event_rate", F.col("events") / F.col("rows"))


def signal_outcomes_panel(panel: DataFrame) -> DataFrame:
    """Outcomes per risk signal from one window pass, without a join.

    Each signal row pairs with the key's label rows whose forward return is
    finite: k of them, with e events and forward returns summing to s.
    """
    kw = series_key_window(panel)
    finite = is_finite_value("future_return_10d")
    stats = panel.withColumns(
        {
            "_k": F.count(F.when(finite, F.lit(1))).over(kw),
            "_e": F.sum(F.when(finite, F.col("risk_event")).otherwise(F.lit(0))).over(kw),
            "_s": F.sum(F.when(finite, F.col("future_return_10d"))).over(kw),
        }
    ).where(F.col("date").isNotNull() & F.col("ticker").isNotNull() & (F.col("_k") > 0))
    agg = stats.groupBy("risk_signal").agg(
        F.sum("_k").cast("long").alias("rows"),
        F.sum("_e").cast("long").alias("events"),
        F.sum("_s").alias("_sum"),
    )
    return agg.select(
        "risk_signal",
        "rows",
        "events",
        (F.col("events") / F.col("rows")).alias("event_rate"),
        (F.col("_sum") / F.col("rows")).alias("mean_forward_return"),
    )


def label_base_rate_by_year(dataset: DataFrame) -> DataFrame:
    agg = dataset.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("risk_event").cast("long").alias("events"),
        F.countDistinct("ticker").alias("tickers"),
    )
    return agg.select("year", "rows", "events", (F.col("events") / F.col("rows")).alias("event_rate"), "tickers")


# -- market series --------------------------------------------------------------


def _by_date() -> Window:
    # One row per trading date: the series length is bounded by the calendar.
    return Window.orderBy("date")


def market_regime_episodes(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("date").isNotNull())
    w = _by_date()
    start = F.when(F.lag("market_regime").over(w).eqNullSafe(F.col("market_regime")), F.lit(0)).otherwise(F.lit(1))
    runs = rows.withColumn("_start", start).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy("_run", "market_regime").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_return").alias("mean_avg_return"),
    ).select("market_regime", "start_date", "end_date", "days", "mean_avg_return")


def market_regime_calendar(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("date").isNotNull())
    return rows.groupBy(F.year("date").alias("year"), "market_regime", "market_trend").agg(
        F.count(F.lit(1)).alias("days")
    )


def worst_market_days(summary: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` dates with the lowest mean return (a top-k, not a full sort)."""
    rows = summary.where(F.col("date").isNotNull() & is_finite_value("avg_return"))
    worst = rows.orderBy(F.col("avg_return").asc(), F.col("date").asc()).limit(top)
    w = Window.orderBy(F.col("avg_return").asc(), F.col("date").asc())
    return worst.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "date",
        "avg_return",
        "cross_sectional_vol",
        "market_regime",
        "market_trend",
    )


def market_drawdown(metrics: DataFrame) -> DataFrame:
    """Equal-weight index compounded from daily mean returns, with its drawdown.

    The running product of (1 + r) is carried as a running sum of
    log|1 + r|, a running count of negative factors for the sign, and a
    running count of zero factors, which keeps it exact in sign and zero
    and accurate to rounding in magnitude.
    """
    rows = metrics.where(F.col("date").isNotNull()).select("date", "avg_return")
    r = F.when(is_finite_value("avg_return"), F.col("avg_return")).otherwise(F.lit(0.0))
    factor = F.lit(1.0) + r
    upto = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = rows.withColumns(
        {
            "_log": F.sum(F.when(factor != 0, F.log(F.abs(factor))).otherwise(F.lit(0.0))).over(upto),
            "_neg": F.sum(F.when(factor < 0, F.lit(1)).otherwise(F.lit(0))).over(upto),
            "_zero": F.sum(F.when(factor == 0, F.lit(1)).otherwise(F.lit(0))).over(upto),
        }
    )
    level = (
        F.when(F.col("_zero") > 0, F.lit(0.0))
        .when(F.col("_neg") % 2 == 1, -F.exp("_log"))
        .otherwise(F.exp("_log"))
    )
    acc = acc.withColumn("index_level", level).withColumn("index_peak", F.max("index_level").over(upto))
    return acc.select(
        "date",
        "avg_return",
        "index_level",
        "index_peak",
        ratio_minus_one("index_level", "index_peak").alias("index_drawdown"),
    )


# -- staged-price checks --------------------------------------------------------


def price_gaps(staged: DataFrame, max_days: int = 7) -> DataFrame:
    """Breaks of more than ``max_days`` calendar days between a ticker's dates."""
    dates = staged.where(F.col("date").isNotNull()).select("ticker", "date").distinct()
    w = Window.partitionBy("ticker").orderBy("date")
    gaps = dates.withColumn("gap_start", F.lag("date").over(w)).withColumn(
        "days", F.datediff("date", "gap_start")
    )
    return gaps.where(F.col("days") > max_days).select(
        "ticker", "gap_start", F.col("date").alias("gap_end"), F.col("days").cast("int").alias("days")
    )


def feature_summary_by_year(matrix: DataFrame, features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Count, mean, spread and range per (year, feature).

    Aggregates all features in one pass per year, then turns the single
    wide row per year into one row per feature.
    """
    vec = F.col("features")
    aggs = []
    for i, name in enumerate(features):
        x = vec[i]
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    wide = matrix.groupBy(F.year("date").alias("year")).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.col(f"n_{i}").alias("n"),
                F.col(f"mean_{i}").alias("mean"),
                F.col(f"sd_{i}").alias("stddev"),
                F.col(f"min_{i}").alias("min_value"),
                F.col(f"max_{i}").alias("max_value"),
            )
            for i, name in enumerate(features)
        ]
    )
    return wide.select("year", F.inline(rows))


def survivorship_bias(labels: DataFrame, membership: DataFrame) -> DataFrame:
    """Per year, what followed for stocks that are in the index today, and for those that were in it on each date.

    ``labels`` are those of clean prices, ``membership`` that of
    :func:`downside.sources.pages.membership_history`.  An unknown start counts
    as membership from the beginning.  Stocks of neither list do not count.
    """
    known = labels.where(is_finite_value("future_return_10d") & F.col("date").isNotNull()).join(membership, "ticker")
    start, end, date = F.col("member_from"), F.col("member_until"), F.col("date")
    sides = {"today": end.isNull(), "then": (start.isNull() | (start <= date)) & (end.isNull() | (end > date))}
    figures = []
    for side, counts in sides.items():
        figures += [
            F.count_if(counts).alias(f"{side}_rows"),
            F.avg(F.when(counts, F.col("risk_event"))).alias(f"{side}_event_rate"),
            F.avg(F.when(counts, F.col("future_return_10d"))).alias(f"{side}_mean_return"),
        ]
    return known.where(sides["today"] | sides["then"]).groupBy(F.year("date").alias("year")).agg(*figures)


def avoidance_backtest(rows: DataFrame, first_year: int | None) -> DataFrame:
    """Daily returns and levels of holding every stock, and of leaving out those flagged on their previous row.

    ``rows`` has one row per ``date`` and ``ticker`` with ``daily_return``, ``signal_flag`` and
    ``model_flag``; a null flag is none.  Dates before ``first_year`` are left out, and all
    without one.  Levels start at 1 before the first date.  Equal weights; a return is 0 where no stock is left.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    before = {f"{side}_out": F.coalesce(F.lag(f"{side}_flag").over(series), F.lit(False)) for side in ("signal", "model")}
    held = rows.withColumns(before).where(is_finite_value("daily_return") & (F.year("date") >= F.lit(first_year)))
    figures = [F.count("*").alias("stocks"), F.avg("daily_return").alias("market_return")]
    for side in ("signal", "model"):
        kept = ~F.col(f"{side}_out")
        figures += [
            F.count_if(kept).alias(f"{side}_held"),
            F.coalesce(F.avg(F.when(kept, F.col("daily_return"))), F.lit(0.0)).alias(f"{side}_return"),
        ]
    daily = held.groupBy("date").agg(*figures)
    # One row per trading date; prices above 0 keep every factor above 0.
    upto = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = {f"{side}_level": F.exp(F.sum(F.log1p(f"{side}_return")).over(upto)) for side in ("market", "signal", "model")}
    return daily.withColumns(levels).select(
        "date", "stocks", "market_return", "market_level",
        *[f"{side}_{figure}" for side in ("signal", "model") for figure in ("held", "return", "level")],
    )
