"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def _key_side(keys: DataFrame, keys_col: str, max_rows: int) -> DataFrame:
    distinct = keys.select(F.col(keys_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return F.broadcast(distinct) if distinct.count() <= max_rows else distinct


def anti_join_keys(
    df: DataFrame, df_key: Column, keys: DataFrame, keys_col: str, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Rows of ``df`` whose ``df_key`` is not among the distinct ``keys[keys_col]``.

    Broadcasting the key set keeps the large side where it is: a key that
    holds a large share of the rows (a one-off backfill file, say) is never
    gathered into one shuffle partition.
    """
    return df.join(_key_side(keys, keys_col, max_rows), df_key == F.col("_k"), "left_anti")


def semi_join_keys(
    df: DataFrame, df_key: Column, keys: DataFrame, keys_col: str, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Rows of ``df`` whose ``df_key`` is among the distinct ``keys[keys_col]``.

    The distinct key set is counted first; up to ``max_rows`` keys it is
    broadcast, so the large side is filtered in its scan stage without a
    shuffle.  A larger key set is joined with an ordinary shuffle join
    instead, keeping the plan sound whatever the universe grows to.
    """
    return df.join(_key_side(keys, keys_col, max_rows), df_key == F.col("_k"), "left_semi")
