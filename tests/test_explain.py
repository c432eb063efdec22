"""Contributions of features to forest scores, against their definition over all sets of features."""

from __future__ import annotations

from itertools import combinations
from math import comb

import pytest

from downside.config import RiskConfig
from downside.plans import models


def _expected(tree: dict, node, row: list[float], known: frozenset[int]) -> float:
    """Probability of label 1 if only the features in ``known`` are."""
    if node.leftChild < 0:
        return node.impurityStats[1] / sum(node.impurityStats)
    left, right = tree[node.leftChild], tree[node.rightChild]
    if node.split.featureIndex in known:
        goes_left = row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        return _expected(tree, left if goes_left else right, row, known)
    weights = [sum(side.impurityStats) for side in (left, right)]
    scores = [_expected(tree, side, row, known) for side in (left, right)]
    return sum(w * s for w, s in zip(weights, scores)) / sum(weights)


def test_contributions_equal_their_definition(spark, small):
    cfg = RiskConfig(forest_trees=3, forest_depth=5)
    trees: dict[int, dict] = {}
    for r in spark.read.parquet(f"{models._forest_folder(spark, small, cfg)}/data").collect():
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData
    got: dict = {}
    for r in models.explain_forest_scores(spark, small, cfg).collect():
        got.setdefault((r.date, r.ticker), {})[r.feature] = r
    assert got and len({r.base_prob for row in got.values() for r in row.values()}) == 1
    for row in got.values():
        assert list(row) == list(cfg.features)
        assert sum(r.contribution for r in row.values()) + row["vol_20"].base_prob == pytest.approx(row["vol_20"].risk_prob, abs=1e-9)
    count = len(cfg.features)
    for row in list(got.values())[:4]:
        values = [r.value for r in row.values()]
        sets = [frozenset(s) for size in range(count + 1) for s in combinations(range(count), size)]
        score = {s: sum(_expected(tree, tree[0], values, s) for tree in trees.values()) / len(trees) for s in sets}
        assert row["vol_20"].base_prob == pytest.approx(score[frozenset()])
        for i, r in enumerate(row.values()):
            want = sum((score[s | {i}] - score[s]) / (count * comb(count - 1, len(s))) for s in sets if i not in s)
            assert r.contribution == pytest.approx(want, abs=1e-9)
