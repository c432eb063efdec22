"""Whitening against numpy on whole tables and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from downside.llm import jobs, whitening


@pytest.mark.parametrize("scale", [1, 200, 2**40, 2**62])
def test_cross_products_are_exact(scale):
    values = np.random.default_rng(3).integers(-scale, scale, (130, 5), endpoint=True)
    values[:, 4] = 7
    exact = values.astype(object)
    assert (whitening.cross_products(values) == exact.T @ exact).all()


def test_whitened_embeddings_match_numpy(spark, medium):
    rows = spark.read.parquet(f"{medium}/embeddings.parquet").collect()
    values = {r.vec_id: np.floor(256 * np.array(r.embedding, float)) for r in rows}
    fitted = np.unique(np.array(list(values.values())), axis=0)
    count, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    got = jobs.whitened_embeddings(spark, medium).toPandas()
    assert len(got) == 4 * len(rows) and set(got.n) == {count} and got.identity_error.max() < 1e-9
    for component, part in got.groupby("component"):
        variance, axis = variances[-component], axes[:, -component]
        want = np.array([(values[i] - sums / count) @ axis for i in part.vec_id]) / np.sqrt(variance)
        assert np.allclose(part.whitened, want, atol=1e-8) or np.allclose(part.whitened, -want, atol=1e-8)
        assert np.allclose(part.explained, variance / np.trace(covariance))
    deviation = {i: int(((count * v - sums) ** 2).sum()) for i, v in values.items()}
    assert all(deviation[i] == d for i, d in zip(got.vec_id, got.deviation))


def test_odd_vectors(spark, odd):
    schema = "vec_id long, values array<long>, n int"
    rows = [(1, [3, 0, 2**62]), (1, [3, 0, 2**62]), (2, [3]), (3, None), (4, [1, None, 2]), (None, [5, 0, 1]), (6, [])]
    vectors = spark.createDataFrame([(*r, 7) for r in rows], schema)
    model = whitening.fit_whitening(vectors)
    got = whitening.whiten(vectors, model).collect()
    assert model.count == 4 and len(model.variances) <= 2  # nothing varies in the second place
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 2, 6] and max(r.deviation for r in got) == 2**63 - 1
    for few in (vectors.where("false"), vectors.where("vec_id = 3"), vectors.where("vec_id = 1")):
        model = whitening.fit_whitening(few)
        assert len(model.variances) == 0 and model.count == few.where("vec_id = 1").distinct().count()
        assert whitening.whiten(few, model).count() == few.where("vec_id = 1").count()
    assert jobs.whitened_embeddings(spark, odd).count() % 4 == 0
