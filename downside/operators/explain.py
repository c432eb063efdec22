"""Why a forest scores a row as it does: exact Shapley contributions of its features.

A leaf is a box in feature space.  If only the features of a set S are known,
a row reaches the leaf with the product of one factor per feature: for those in S,
1 inside the box and 0 outside; for all others the share of training
weight that took the leaf's side at the splits on that feature.  The Shapley
value of such a product is the integral of its slope along the line from "nothing
known" to "all known".  That slope is a polynomial, which a few Gauss-Legendre
points integrate exactly, so no set of features is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE, LEAVES_AT_ONCE = 64, 256
"""So few that a block's numbers stay in a processor's cache."""


@dataclass(frozen=True)
class ForestLeaves:
    """All leaves of a forest, one row per leaf and one column per feature."""

    low: np.ndarray  # the box excludes this value
    high: np.ndarray  # and includes this one
    share: np.ndarray  # of the training weight, at the splits on the feature
    score: np.ndarray  # probability of label 1, divided by the number of trees

    @property
    def base(self) -> float:
        """Expected score of a row of which nothing is known."""
        return float(self.score @ self.share.prod(axis=1))


def forest_leaves(nodes: DataFrame, features: int) -> ForestLeaves:
    """The leaves of a stored forest, from the ``data`` table of its folder.

    The nodes come to the driver; tree count and depth bound their number.
    """
    columns = ["treeID", *[f"nodeData.{c}" for c in ("id", "leftChild", "rightChild", "impurityStats")]]
    split = [F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")]
    found = nodes.select(*columns, *split).toPandas().sort_values(["treeID", "id"], ignore_index=True)
    first = np.arange(len(found)) - found.id.to_numpy()  # row of each node's root
    left, right = (first + found[c].to_numpy() for c in ("leftChild", "rightChild"))
    inner = found.leftChild.to_numpy() >= 0
    weights = np.array(found.impurityStats.tolist(), float).reshape(len(found), -1)
    total = weights.sum(axis=1)

    at = np.flatnonzero(found.id == 0)
    trees = len(at)
    low, high, share = (np.full((trees, features), v) for v in (-np.inf, np.inf, 1.0))
    done = []
    while len(at):
        leaf = ~inner[at]
        done.append((low[leaf], high[leaf], share[leaf], weights[at[leaf], 1] / total[at[leaf]] / trees))
        at, low, high, share = at[~leaf], low[~leaf], high[~leaf], share[~leaf]
        row, feature = np.arange(len(at)), found.feature.to_numpy()[at]
        threshold = found.threshold.to_numpy()[at]
        sides = []
        for child, bound, tighter in ((left[at], 1, np.minimum), (right[at], 0, np.maximum)):
            box, part = [low.copy(), high.copy()], share.copy()
            box[bound][row, feature] = tighter(box[bound][row, feature], threshold)
            part[row, feature] *= total[child] / total[at]
            sides.append((child, *box, part))
        at, low, high, share = (np.concatenate(both) for both in zip(*sides))
    return ForestLeaves(*(np.concatenate(parts) for parts in zip(*done)))


def shapley_values(rows: np.ndarray, leaves: ForestLeaves) -> np.ndarray:
    """Contribution of every feature to the score of every row."""
    count = rows.shape[1]
    points, weights = np.polynomial.legendre.leggauss(count // 2 + 1)
    found = np.zeros(rows.shape)
    for i in range(0, len(rows), ROWS_AT_ONCE):
        block = rows[i : i + ROWS_AT_ONCE]
        for j in range(0, len(leaves.score), LEAVES_AT_ONCE):
            low, high, share = (a[j : j + LEAVES_AT_ONCE].T for a in (leaves.low, leaves.high, leaves.share))
            inside = [((x[:, None] > a) & (x[:, None] <= b)).astype(float) for x, a, b in zip(block.T, low, high)]
            factor = np.empty_like(inside[0])
            for known, weight in zip((points + 1) / 2, weights / 2):
                reach = np.tile(leaves.score[j : j + LEAVES_AT_ONCE] * weight, (len(block), 1))
                for f in range(count):
                    np.multiply(inside[f], known, out=factor)
                    factor += (1 - known) * share[f]
                    reach *= factor
                # slope over factor: (1 - share) / factor inside the box, -1 / (1 - known) outside
                outside = -1 / (1 - known)
                anywhere = outside * reach.sum(axis=1)
                for f in range(count):
                    within = (1 - share[f]) / ((1 - known) * share[f] + known) - outside
                    found[i : i + ROWS_AT_ONCE, f] += np.multiply(reach, inside[f], out=factor) @ within + anywhere
    return found


def explain_scores(scored: DataFrame, leaves: ForestLeaves, features: tuple[str, ...]) -> DataFrame:
    """One row per row of ``scored`` and feature, with what the feature adds to the row's score.

    ``scored`` has ``date``, ``ticker``, ``features`` and ``risk_prob``.  ``base_prob``
    plus the contributions of a row gives its ``risk_prob``.
    """

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = shapley_values(np.array(batch.features.tolist(), float), leaves)
                yield batch.assign(contributions=list(values))

    schema = "date date, ticker string, features array<double>, risk_prob double, contributions array<double>"
    # A fixed number of parts: few rows, but each costs a pass over all leaves.
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = scored.select("date", "ticker", "features", "risk_prob").repartition(parts, "ticker").mapInPandas(explain, schema)
    names = F.array(*[F.lit(f) for f in features])
    each = F.inline(F.arrays_zip(names.alias("feature"), F.col("features").alias("value"), F.col("contributions").alias("contribution")))
    columns = ("date", "ticker", "feature", "value", "contribution")
    return rows.select("date", "ticker", "risk_prob", each).select(*columns, F.lit(leaves.base).alias("base_prob"), "risk_prob")
