"""Parameters of the risk model, with the published values as defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

# Model features, in the order the classifiers see them.
FEATURE_COLUMNS = (
    "daily_return",
    "vol_20",
    "vol_30",
    "vol_60",
    "ma_20",
    "ma_50",
    "ma_200",
    "price_to_ma50",
    "price_to_ma200",
)

# Columns of the per-row feature table, in output order.
PRICE_FEATURE_COLUMNS = ("date", "ticker", "adj_close") + FEATURE_COLUMNS


@dataclass(frozen=True)
class RiskConfig:
    """Windows, horizon and thresholds of the risk rules.

    Window lengths count rows of a ticker's series, not calendar days.
    """

    vol_windows: tuple[int, ...] = (20, 30, 60)
    ma_windows: tuple[int, ...] = (20, 50, 200)
    ratio_windows: tuple[int, ...] = (50, 200)
    horizon: int = 10
    event_threshold: float = -0.05
    # Stock-level volatility regime cut-offs on vol_30.
    high_vol: float = 0.03
    low_vol: float = 0.015
    # Market-level regime cut-offs on avg_vol_30 and breadth above ma_200.
    market_high_vol: float = 0.025
    market_low_vol: float = 0.015
    breadth_low: float = 0.4
    breadth_high: float = 0.6
    # Market trend cut-offs on breadth above ma_50.
    trend_bull: float = 0.5
    trend_bear: float = 0.4
    # Model settings.
    test_size: float = 0.2
    logistic_c: float = 1.0
    logistic_max_iter: int = 1000
    forest_trees: int = 200
    forest_depth: int = 10
    forest_min_leaf: int = 20
    forest_seed: int = 42
    prediction_threshold: float = 0.5
    start_date: str = "2010-01-01"
    # Rolling means and deviations from block sums (fast, equal up to
    # rounding) or from Spark's sliding frames (re-aggregated per row).
    exact_frames: bool = False
    # Rows of one ticker above which its series is dealt into date ranges, so
    # that no task sorts more than about so many rows of it.
    longest_series: int = 1_000_000
    features: tuple[str, ...] = field(default=FEATURE_COLUMNS)


DEFAULT = RiskConfig()
