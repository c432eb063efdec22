"""Column expressions: safe division, NaN tests, key forms and the risk rules.

Every rule compares exact doubles strictly, takes the first matching branch,
and lets a NULL operand fall through to the last branch.  Spark orders NaN
above every number, so a NaN volatility counts as high.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from downside.config import DEFAULT, RiskConfig

# White space trimmed from ticker keys: blanks, tabs, line breaks and the
# no-break space U+00A0.
KEY_TRIM_CHARS = " \t\n\r\f\v\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_minus_one(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator - 1``, NULL when the denominator is zero."""
    return F.try_divide(col(numerator), col(denominator)) - F.lit(1.0)


def is_finite_value(c: str | Column) -> Column:
    """Neither NULL nor NaN."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def key_ticker(c: str | Column = "ticker") -> Column:
    """Compare form of a ticker: upper case, surrounding white space removed."""
    return F.upper(F.btrim(col(c), F.lit(KEY_TRIM_CHARS)))


def dots_to_dashes(c: str | Column) -> Column:
    """Class-share notation of request tickers: every '.' becomes '-'."""
    return F.translate(col(c), ".", "-")


def vol_regime(cfg: RiskConfig = DEFAULT, vol: str = "vol_30") -> Column:
    v = F.col(vol)
    return (
        F.when(v > F.lit(cfg.high_vol), F.lit("high_vol"))
        .when(v < F.lit(cfg.low_vol), F.lit("low_vol"))
        .otherwise(F.lit("normal_vol"))
    )


def trend_regime(ratio: str = "price_to_ma200") -> Column:
    return F.when(F.col(ratio) > F.lit(1.0), F.lit("uptrend")).otherwise(F.lit("downtrend"))


def risk_signal(cfg: RiskConfig = DEFAULT, vol: str = "vol_30", ratio: str = "price_to_ma200") -> Column:
    v, r = F.col(vol), F.col(ratio)
    return (
        F.when((v > F.lit(cfg.high_vol)) & (r < F.lit(1.0)), F.lit("risk_off"))
        .when((v < F.lit(cfg.low_vol)) & (r > F.lit(1.0)), F.lit("risk_on"))
        .otherwise(F.lit("neutral"))
    )


def market_regime(cfg: RiskConfig = DEFAULT) -> Column:
    v, b = F.col("avg_vol_30"), F.col("pct_above_ma200")
    return (
        F.when((v > F.lit(cfg.market_high_vol)) & (b < F.lit(cfg.breadth_low)), F.lit("high_risk"))
        .when((v < F.lit(cfg.market_low_vol)) & (b > F.lit(cfg.breadth_high)), F.lit("low_risk"))
        .otherwise(F.lit("moderate_risk"))
    )


def market_trend(cfg: RiskConfig = DEFAULT) -> Column:
    r, b = F.col("avg_return"), F.col("pct_above_ma50")
    return (
        F.when((r > F.lit(0.0)) & (b > F.lit(cfg.trend_bull)), F.lit("bullish"))
        .when((r < F.lit(0.0)) & (b < F.lit(cfg.trend_bear)), F.lit("bearish"))
        .otherwise(F.lit("neutral"))
    )


def sigmoid(z: Column) -> Column:
    """Logistic function, written to stay finite for large |z|."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.exp(z) / (F.lit(1.0) + F.exp(z)))
