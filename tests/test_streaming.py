"""Streaming and incremental jobs end where the batch jobs end, and restart cleanly."""

from __future__ import annotations

import tempfile

import pytest
from downside.plans import context
from downside.streaming import jobs
from tests.compare import assert_same_rows, spark_frame


def test_stream_stage_equals_batch_and_restarts_without_repeats(spark, small, fresh_store):
    first = jobs.stream_stage_prices(spark, small).count()
    again = jobs.stream_stage_prices(spark, small)
    assert again.count() == first == context.staged(spark, small).count()


def _two_landings(spark, small) -> str:
    """A folder whose raw price table landed as two files, the second holding late rows."""
    import os
    import time

    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="downside-test-landing-")
    table = pq.read_table(f"{small}/raw_prices.parquet")
    cut = table.column("loaded_at").to_pandas() <= "2018-01-01"
    pq.write_table(table.filter(cut.to_numpy()), os.path.join(folder, "raw_prices.parquet.1"))
    time.sleep(1.1)
    pq.write_table(table.filter((~cut).to_numpy()), os.path.join(folder, "raw_prices.parquet.2"))
    return folder


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set(jobs.FILES_CONF, "1")
    yield
    spark.conf.unset(jobs.FILES_CONF)


def test_rows_landing_after_a_stop_are_counted_once(spark, fresh_store, monkeypatch):
    import datetime as dt
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="downside-test-stop-")

    def land(n: int) -> None:
        days = [dt.date(2020, 1, 6) + dt.timedelta(days=i) for i in range(n)]
        columns = {
            "date": pa.array(days), "ticker": ["A"] * n, "adj_close": [10.0 + i for i in range(n)], "source_file": ["f"] * n,
            "loaded_at": pa.array([dt.datetime(d.year, d.month, d.day, 20) for d in days], pa.timestamp("us")),
        }
        pq.write_table(pa.table(columns), os.path.join(folder, "raw_prices.parquet"))

    whole = jobs.refresh_feature_buckets

    def stopped(*args, **kwargs):
        whole(*args, **kwargs)
        raise InterruptedError("stopped before the range was marked as done")

    land(3)
    monkeypatch.setattr(jobs, "refresh_feature_buckets", stopped)
    try:
        jobs.incremental_feature_refresh(spark, folder)
    except InterruptedError:
        pass
    monkeypatch.setattr(jobs, "refresh_feature_buckets", whole)
    land(4)
    spark.catalog.clearCache()
    assert_same_rows(spark_frame(jobs.incremental_feature_refresh(spark, folder)), spark_frame(context.features(spark, folder)))
    assert jobs.incremental_feature_refresh(spark, folder).count() == 4


def test_files_that_appear_late_are_taken_once(spark, fresh_store, tmp_path):
    import datetime as dt

    from tests.helpers import raw_frame, trading_days

    days = trading_days(30)

    def land(some, landed: dt.datetime) -> None:
        rows = [(d, "A", 10.0 + d.day, "f", landed) for d in some]
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw_prices.parquet")

    for some, landed in ((days[5:20], 5), (days[:5], 5), (days[20:25], 3), (days[25:], 9)):
        land(some, dt.datetime(2022, 1, landed))
        got = jobs.incremental_feature_refresh(spark, str(tmp_path))
        assert_same_rows(spark_frame(got), spark_frame(context.features(spark, str(tmp_path))))
    assert jobs.incremental_feature_refresh(spark, str(tmp_path)).count() == 30
