"""The forest's splits against a recount of its rows, its stored form, and how its work is dealt out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from downside.config import RiskConfig
from downside.operators import models


def _rows(spark, count=6000):
    """Made-up rows with a sharp rule: an event where the first feature is above 0.25 and the second below 0."""
    noise = [F.xxhash64("id", F.lit(i)) % 10_000 / 10_000.0 for i in range(9)]
    rows = spark.range(count).select(
        F.date_add(F.lit("2015-01-01").cast("date"), (F.col("id") / 40).cast("int")).alias("date"),
        (F.col("id") % 40).cast("string").alias("ticker"),
        F.array(*noise).alias("features"),
    )
    event = (F.col("features")[0] > 0.25) & (F.col("features")[1] < 0)
    return rows.withColumn("label", event.cast("int")).withColumn("weight", F.when(event, 2.0).otherwise(0.75))


def test_every_node_holds_the_rows_that_reach_it(spark):
    rows = _rows(spark)
    grown = models.fit_forest(rows, RiskConfig(forest_trees=30, forest_depth=3, forest_min_leaf=20))
    x, y, w = (np.array(c) for c in zip(*rows.select("features", "label", "weight").collect()))
    expected = np.array([w[y == 0].sum(), w[y == 1].sum()])
    assert grown.weights[grown.roots].mean(axis=0) == pytest.approx(expected, rel=0.02)
    inner = grown.left != grown.right
    assert grown.weights[grown.left[inner]] + grown.weights[grown.right[inner]] == pytest.approx(grown.weights[inner])
    for root in grown.roots:
        if inner[root]:
            goes_left = x[:, grown.feature[root]] <= grown.threshold[root]
            share = w[goes_left].sum() / w.sum()
            assert grown.weights[grown.left[root]].sum() / grown.weights[root].sum() == pytest.approx(share, abs=0.05)
    # 20 sampled rows weigh at least 20 times the smaller weight.
    assert grown.weights.sum(axis=1).min() >= 20 * 0.75
    chosen = grown.probabilities(x) > 0.5
    assert (chosen == (y == 1)).mean() > 0.9


def test_counts_do_not_grow_with_the_partitions_of_the_rows(spark):
    """Each task of a pass sends a whole set of counts, so there must not be one for each partition."""
    sc, old = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    rows, depth, parts = _rows(spark), 6, 50
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    sc.setJobGroup("forest-passes", "tasks of a fit")
    try:
        models.fit_forest(rows, RiskConfig(forest_trees=2, forest_depth=depth))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", old)
    track = sc.statusTracker()
    stages = {s for job in track.getJobIdsForGroup("forest-passes") for s in track.getJobInfo(job).stageIds}
    ran = [info.numCompletedTasks for info in map(track.getStageInfo, stages) if info]
    assert len(ran) > depth and sum(n >= parts for n in ran) <= 1
