"""Per-ticker time-series layers: features, forward labels and stock signals.

A ticker's rows are ordered by date (NULL dates last), then by price (NaN
after numbers); a window counts rows, not calendar days, and partial windows
count.  All window columns share one partitioning and ordering, so the whole
panel costs one shuffle by ticker and one sort, whatever columns are asked
for.  A series that is too long for one task, such as that of all rows without a
ticker, is dealt into date ranges first (:func:`in_date_ranges`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from downside.config import DEFAULT, FEATURE_COLUMNS, PRICE_FEATURE_COLUMNS, RiskConfig
from downside.functions.columns import ratio_minus_one, risk_signal, trend_regime, vol_regime

TASK_ROWS = 250_000
"""Rows of a large table that one task of the window pass sorts, about; its memory depends on this and not on the table."""

LABEL_COLUMNS = ("date", "ticker", "adj_close", "future_return_10d", "risk_event")

SIGNAL_COLUMNS = tuple(c for c in PRICE_FEATURE_COLUMNS if c != "ma_20") + (
    "rolling_peak",
    "drawdown",
    "vol_regime",
    "trend_regime",
    "risk_signal",
)


def _series(df: DataFrame | None) -> list[str]:
    """Columns that tell series apart; a long one may be dealt into segments, see :func:`in_date_ranges`."""
    return ["ticker", "segment"] if df is not None and "segment" in df.columns else ["ticker"]


def ticker_window(df: DataFrame | None = None) -> WindowSpec:
    return Window.partitionBy(*_series(df)).orderBy(F.col("date").asc_nulls_last(), F.col("adj_close").asc_nulls_last())


def trailing(n: int, df: DataFrame | None = None) -> WindowSpec:
    """The current row and up to ``n - 1`` rows before it."""
    return ticker_window(df).rowsBetween(-(n - 1), Window.currentRow)


def _dealt_to_tasks(staged: DataFrame, rows: int) -> DataFrame:
    """``staged`` with every series in one partition, in as many partitions as its number of rows asks for."""
    return staged.repartition(-(-rows // TASK_ROWS), *_series(staged))


def in_date_ranges(staged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """``staged`` with every series of more than ``cfg.longest_series`` rows dealt into date ranges.

    Tables of up to so many rows come back as they are, and larger ones without
    such a series dealt to tasks of like size.  Otherwise rows also get a
    ``segment``, by which windows part a series, and each range also gets copies
    of the dates around it that its results depend on: those with the rows that
    the longest average reaches back to, and those with the rows that labels
    look ahead to.  Copies are marked ``borrowed`` and left out by
    :func:`own_rows`.  ``highest`` is the price, raised in the dates before a
    range to the highest price of all earlier ones.  A date is never split, so
    rows of one (date, ticker) key stay together.
    """
    rows = staged.count()
    if rows <= cfg.longest_series:
        return staged
    sizes = staged.groupBy("ticker").count().where(F.col("count") > cfg.longest_series)
    long = sizes.select(F.col("ticker").alias("_ticker")).cache()  # no more than one per longest_series rows
    if long.isEmpty():
        return _dealt_to_tasks(staged, rows)
    is_long = F.col("ticker").eqNullSafe(F.col("_ticker"))
    dates = staged.join(long, is_long, "left_semi").groupBy("ticker", "date")
    dates = dates.agg(F.count("*").alias("rows"), F.max("adj_close").alias("highest"))
    before = Window.partitionBy("ticker").orderBy(F.col("date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("rows").over(before), F.lit(0))
    dates = dates.select("ticker", "date", "rows", begin.alias("begin"), F.max("highest").over(before).alias("peak"))
    dates = dates.withColumns({"end": F.col("begin") + F.col("rows"), "segment": 1 + F.floor(F.col("begin") / cfg.longest_series)}).cache()
    ranges = dates.groupBy(F.col("ticker").alias("_ticker"), F.col("segment").alias("_segment"))
    ranges = ranges.agg(F.min("begin").alias("first"), F.max("end").alias("last"))
    reach = max(cfg.vol_windows + cfg.ma_windows) + 1
    near = (F.col("end") > F.col("first") - reach) & (F.col("begin") < F.col("last") + cfg.horizon)
    wanted = dates.join(ranges, is_long & near).select(
        "_ticker",
        F.col("date").alias("_date"),
        F.col("_segment").alias("segment"),
        (F.col("segment") != F.col("_segment")).alias("borrowed"),
        F.when(F.col("segment") < F.col("_segment"), F.col("peak")).alias("_peak"),
    )
    dealt = staged.join(wanted, is_long & F.col("date").eqNullSafe(F.col("_date")))
    dealt = dealt.select(*staged.columns, "segment", "borrowed", F.greatest("adj_close", "_peak").alias("highest"))
    whole = staged.join(long, is_long, "left_anti")
    whole = whole.select("*", F.lit(0).alias("segment"), F.lit(False).alias("borrowed"), F.col("adj_close").alias("highest"))
    return _dealt_to_tasks(dealt.unionByName(whole), rows)


def own_rows(df: DataFrame) -> DataFrame:
    """``df`` without the copies that :func:`in_date_ranges` lent to neighbouring ranges."""
    return df.where("NOT borrowed").drop("borrowed", "highest") if "borrowed" in df.columns else df


def _block_size(cfg: RiskConfig) -> int:
    from math import gcd

    g = 0
    for n in cfg.vol_windows + cfg.ma_windows:
        g = gcd(g, n)
    return max(g, 1)


class _RollingSums:
    """Sums and counts over the last n rows, built from block sums with ``lag``.

    A level-0 block covers the current row and the ``g - 1`` before it (one
    small sliding frame).  Each higher level adds ``k`` lagged blocks of the
    level below into a block ``k`` times longer, so a window of ``n`` rows
    is a handful of lagged block sums: per row, ``g`` aggregate updates and
    a few lookups instead of re-aggregating ``n`` rows.  NULL values are
    skipped and counted apart; NaN and infinities propagate exactly as in a
    direct sum.
    """

    def __init__(self, g: int, df: DataFrame):
        self.g = g
        self.w = ticker_window(df)
        self.block = self.w.rowsBetween(-(g - 1), Window.currentRow)

    @staticmethod
    def _lag(name: str, offset: int, w) -> Column:
        if offset == 0:
            return F.coalesce(F.col(name), F.lit(0.0))
        return F.coalesce(F.lag(name, offset).over(w), F.lit(0.0))

    def add(self, df: DataFrame, values: dict[str, tuple[Column, tuple[int, ...]]]) -> DataFrame:
        """Add ``_sum_{name}_{n}`` and ``_cnt_{name}_{n}`` for every value and every n of its windows.

        Blocks of one level are added for all values together: Spark then passes
        over a series once per level, not once per level and value.
        """
        g = self.g
        blocks: dict[str, Column] = {}
        for name, (value, _) in values.items():
            blocks |= {f"_s{g}_{name}": F.sum(value).over(self.block), f"_c{g}_{name}": F.count(value).over(self.block)}
        df = df.withColumns(blocks)
        have = {name: [g] for name in values}
        for name, (_, windows) in values.items():
            # The largest divisor chain toward the biggest window.
            for n in sorted(set(windows)):
                if n % have[name][-1] == 0 and n > have[name][-1] and n // have[name][-1] <= 5:
                    have[name].append(n)
        for level in range(1, max(map(len, have.values()))):
            blocks = {}
            for name, sizes in have.items():
                if level < len(sizes):
                    lo, hi = sizes[level - 1], sizes[level]
                    blocks |= {f"_{kind}{hi}_{name}": self._joined(f"_{kind}{lo}_{name}", lo, hi) for kind in "sc"}
            df = df.withColumns(blocks)
        out = {}
        for name, (_, windows) in values.items():
            for n in sorted(set(windows)):
                base = max(b for b in have[name] if n % b == 0)
                out[f"_sum_{name}_{n}"] = self._joined(f"_s{base}_{name}", base, n)
                out[f"_cnt_{name}_{n}"] = self._joined(f"_c{base}_{name}", base, n)
        return df.withColumns(out)

    def _joined(self, block: str, rows: int, n: int) -> Column:
        """The last ``n`` rows' total, from the column ``block`` of totals over ``rows`` rows."""
        return sum((self._lag(block, j * rows, self.w) for j in range(1, n // rows)), self._lag(block, 0, self.w))


def with_returns(staged: DataFrame) -> DataFrame:
    """Add the simple return from the ticker's previous row."""
    return staged.withColumn("daily_return", ratio_minus_one("adj_close", F.lag("adj_close").over(ticker_window(staged))))


def with_features(staged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Add return, rolling volatilities, moving averages and trend ratios.

    Volatility is the sample standard deviation of the non-NULL returns in
    the last n rows (NULL below two values); a moving average is the mean
    price of the last n rows.  By default both come from block sums (see
    ``_RollingSums``): the mean is sum / count and the variance
    (sum of squares - sum^2 / count) / (count - 1), which for daily returns
    matches a direct computation to within rounding.  ``exact_frames``
    switches to Spark's per-row sliding aggregates.
    """
    out = with_returns(staged)
    g = _block_size(cfg)
    cols: dict[str, Column] = {}
    if cfg.exact_frames or g == 1:
        for n in cfg.vol_windows:
            cols[f"vol_{n}"] = F.stddev_samp("daily_return").over(trailing(n, staged))
        for n in cfg.ma_windows:
            cols[f"ma_{n}"] = F.avg("adj_close").over(trailing(n, staged))
        out = out.withColumns(cols)
    else:
        rs = _RollingSums(g, staged)
        r = F.col("daily_return")
        out = rs.add(out, {"p": (F.col("adj_close"), cfg.ma_windows), "r": (r, cfg.vol_windows), "r2": (r * r, cfg.vol_windows)})
        for n in cfg.ma_windows:
            s, c = F.col(f"_sum_p_{n}"), F.col(f"_cnt_p_{n}")
            cols[f"ma_{n}"] = F.when(c > 0, s / c)
        for n in cfg.vol_windows:
            s1, s2, c = F.col(f"_sum_r_{n}"), F.col(f"_sum_r2_{n}"), F.col(f"_cnt_r_{n}")
            var = (s2 - s1 * s1 / c) / (c - F.lit(1.0))
            cols[f"vol_{n}"] = F.when(c >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
        out = out.withColumns(cols)
        out = out.drop(*[c for c in out.columns if c.startswith("_s") or c.startswith("_c")])
    return out.withColumns(
        {f"price_to_ma{n}": F.try_divide(F.col("adj_close"), F.col(f"ma_{n}")) for n in cfg.ratio_windows}
    )


def with_labels(staged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Add the return ``horizon`` rows ahead and the 0/1 risk event.

    The event tests the double exactly as computed; an unknown (NULL) or NaN
    forward return is not an event.
    """
    w = ticker_window(staged)
    ahead = F.lead("adj_close", cfg.horizon).over(w)
    out = staged.withColumns(
        {
            "future_return_10d": ratio_minus_one(ahead, "adj_close"),
            # Date of the row the label looks at, for checks of label overlap.
            "horizon_date": F.lead("date", cfg.horizon).over(w),
        }
    )
    return out.withColumn(
        "risk_event",
        F.when(F.col("future_return_10d") < F.lit(cfg.event_threshold), F.lit(1)).otherwise(F.lit(0)),
    )


def with_signals(features: DataFrame, cfg: RiskConfig = DEFAULT, highest: str = "adj_close") -> DataFrame:
    """Add running peak, drawdown and the three regime labels.

    The peak is an expanding maximum; NaN is the greatest double in Spark, so
    once a NaN price is seen the peak stays NaN.  Where ``features`` begin in
    the middle of a series, ``highest`` names a column that tells each row's
    price or a higher one seen before it.
    """
    expanding = ticker_window(features).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = features.withColumn("rolling_peak", F.max(highest).over(expanding))
    return out.withColumns(
        {
            "drawdown": ratio_minus_one("adj_close", "rolling_peak"),
            "vol_regime": vol_regime(cfg),
            "trend_regime": trend_regime(),
            "risk_signal": risk_signal(cfg),
        }
    )


def _highest(dealt: DataFrame) -> str:
    return "highest" if "highest" in dealt.columns else "adj_close"


def price_features(staged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return own_rows(with_features(in_date_ranges(staged, cfg), cfg)).select(*PRICE_FEATURE_COLUMNS)


def risk_labels(staged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return own_rows(with_labels(in_date_ranges(staged, cfg), cfg)).select(*LABEL_COLUMNS)


def risk_signals(staged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    dealt = in_date_ranges(staged, cfg)
    return own_rows(with_signals(with_features(dealt, cfg), cfg, _highest(dealt))).select(*SIGNAL_COLUMNS)


def risk_panel(staged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Features, labels and signals of every staged row in one window pass."""
    dealt = in_date_ranges(staged, cfg)
    return own_rows(with_signals(with_labels(with_features(dealt, cfg), cfg), cfg, _highest(dealt)))


def rolling_beta(staged: DataFrame, rows: int = 60) -> DataFrame:
    """Slope of each ticker's returns on the equal-weight market return over its last ``rows`` rows.

    Rows where either return is missing or not finite keep their place in
    the window but take no part; with fewer than two others, or without any
    spread in the market returns, the beta is NULL.  The market return has
    one row per trading date, so it is joined without moving the series.
    """
    returns = with_returns(staged)
    market = returns.where(F.col("date").isNotNull()).groupBy("date").agg(F.avg("daily_return").alias("market_return"))
    finite = (F.abs("daily_return") < F.lit(float("inf"))) & (F.abs("market_return") < F.lit(float("inf")))
    slope = F.regr_slope(F.when(finite, F.col("daily_return")), F.when(finite, F.col("market_return")))
    return (
        returns.join(F.broadcast(market), "date", "left")
        .withColumn(f"beta_{rows}", slope.over(trailing(rows)))
        .select("date", "ticker", "daily_return", "market_return", f"beta_{rows}")
    )


def key_window(df: DataFrame | None = None) -> WindowSpec:
    """All rows of one (ticker, date) key, as the rows of the ticker that tie with the current one on date.

    The order is the beginning of :func:`ticker_window`'s, so the panel's one
    sort serves both.
    """
    order = F.col("date").asc_nulls_last()
    return Window.partitionBy(*_series(df)).orderBy(order).rangeBetween(Window.currentRow, Window.currentRow)


def paired_with_labels(panel: DataFrame, label_fields: tuple[str, ...] = ("risk_event",)) -> DataFrame:
    """Each keyed panel row once per known label row of its (date, ticker) key.

    This is the inner join of features and known labels on (date, ticker),
    done inside the window pass: the known label rows of a key are gathered
    over the key window (a key holds a row per landing of that price, so a
    handful) and each feature row is repeated once per label row, giving
    j * k rows for a key seen j times with k known labels.  Rows with a NULL
    date or ticker never pair, as in an equi-join.
    """
    known = F.when(
        F.col("future_return_10d").isNotNull(), F.struct(*[F.col(c).alias(c) for c in label_fields])
    )
    gathered = panel.withColumn("_labels", F.collect_list(known).over(key_window(panel)))
    keyed = gathered.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    return keyed.drop(*label_fields).select("*", F.explode("_labels").alias("_l")).select(
        "*", *[F.col(f"_l.{c}").alias(c) for c in label_fields]
    ).drop("_labels", "_l")


def model_dataset_from_panel(panel: DataFrame) -> DataFrame:
    """The model dataset from one window pass: features paired with known labels."""
    return paired_with_labels(panel).select(*PRICE_FEATURE_COLUMNS, "risk_event")


__all__ = [
    "FEATURE_COLUMNS",
    "LABEL_COLUMNS",
    "SIGNAL_COLUMNS",
    "in_date_ranges",
    "key_window",
    "model_dataset_from_panel",
    "own_rows",
    "paired_with_labels",
    "price_features",
    "risk_labels",
    "risk_panel",
    "risk_signals",
    "rolling_beta",
    "ticker_window",
    "with_features",
    "with_labels",
    "with_signals",
]
