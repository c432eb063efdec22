"""Layer store semantics and the resumable refresh of all layers."""

from __future__ import annotations

import tempfile

import pytest
from downside.sources.store import LayerStore


def test_replace_is_atomic_and_refuses_empty(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="downside-test-"))
    v1 = store.replace(spark.range(3), "t")
    assert store.read("t").count() == 3
    with pytest.raises(ValueError):
        store.replace(spark.range(0), "t", allow_empty=False)
    assert store.current_version("t") == v1
    store.replace(spark.range(5), "t")
    assert store.read("t").count() == 5


def test_stored_tables_are_small(spark, fresh_store, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    prices = spark.range(5000).selectExpr("100 + sin(id) AS adj_close").coalesce(1)
    prices.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    store.replace(prices, "kept", "1")
    store.add(prices, "kept", "2")
    sizes = [sum(f.stat().st_size for f in (tmp_path / folder).glob("*.parquet")) for folder in ("plain", "kept/v=1", "kept/v=2")]
    assert max(sizes[1:]) < 0.97 * sizes[0]
