"""Equity downside-risk analytics on Spark.

The package turns landed daily prices into staged prices, per-stock features,
forward risk labels, per-stock and market risk regimes, and trained risk
models.  Every transformation is a ``DataFrame -> DataFrame`` function, so the
same code runs on a laptop and on a cluster; job functions in
:mod:`downside.plans` read tables from a folder and store the layers they
build.
"""

from downside.config import RiskConfig

__all__ = ["RiskConfig"]
