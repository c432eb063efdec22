"""Stored-page extraction, vendor batches, CSV line parsing and keyed merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from downside.operators.staging import upsert_prices
from downside.sources import load_files
from downside.sources.tables import LOAD_LINES, UNIVERSE_PAGES, VENDOR_FRAMES
from tests.helpers import raw_frame

# Made-up member pages for the tests.
FACTS = "<table><tr><th>Field</th><th>Value</th></tr><tr><td>Members</td><td>2</td></tr></table>"
MEMBERS = (
    "<table><thead><tr><th>Symbol</th><th>Security</th></tr></thead><tbody>"
    "<tr><td><a href='q/AAA'>AAA</a></td><td>A &amp; Co</td></tr>"
    "<tr><td> bb.b </td><td>Bee</td></tr>"
    "<tr><td>AAA</td><td>A again</td></tr></tbody></table>"
)
CHANGES = "<table><tr><th>Date</th><th>Symbol</th></tr><tr><td>2025-01-02</td><td>ZZZ</td></tr></table>"


@pytest.mark.parametrize(
    "line, reason",
    [
        ("2014-10-27,ABCD,17.1509", None),
        ("2014-10-27,abcd,1.5e2\r", None),
        ("2014-10-27,ABCD,NaN", None),
        ("﻿date,ticker,adj_close", "bad_date"),
        ("2014/10/27,ABCD,1", "bad_date"),
        ("2014-02-31,ABCD,1", "bad_date"),
        ("2014-10-27 00:00:00,ABCD,1", "bad_date"),
        (",ABCD,1", "bad_date"),
        ("2014-10-27,,1", "empty_ticker"),
        ("2014-10-27,ABCD,", "bad_price"),
        ("2014-10-27,ABCD,N/A", "bad_price"),
        ('2014-10-27,ABCD,"1,234.5"', "field_count"),
        ("2014-10-27,ABCD,1,XNAS", "field_count"),
    ],
)
def test_csv_line_checks(spark, line, reason):
    df = spark.createDataFrame([("f.csv", 1, line)], LOAD_LINES)
    got = load_files.parsed_lines(df).first()
    assert got["reason"] == reason


def test_upsert_any_order_and_twice(spark):
    d = dt.date(2020, 1, 2)
    t1, t2 = dt.datetime(2020, 1, 3, 6), dt.datetime(2020, 3, 1, 6)
    rows = [
        (d, "aaa", 10.0, "eod_20200102.csv", t1),
        (d, " AAA ", 9.5, "restate_20200301.csv", t2),
        (d, "BBB", None, "eod_20200102.csv", t1),
        (d, "BBB", 5.0, "eod_20200102.csv", t1),
        (None, "CCC", 1.0, "eod_20200102.csv", t1),
        (d, "  ", 1.0, "eod_20200102.csv", t1),
    ]
    all_at_once = {(r.ticker, r.adj_close) for r in upsert_prices(raw_frame(spark, rows)).collect()}
    assert all_at_once == {("AAA", 9.5), ("BBB", 5.0)}
    first = upsert_prices(raw_frame(spark, rows[3:]))
    second = upsert_prices(raw_frame(spark, rows[:3]), first)
    again = upsert_prices(raw_frame(spark, rows), second)
    assert {(r.ticker, r.adj_close) for r in again.collect()} == all_at_once


def test_layout_schema_is_fixed(spark, small, fresh_store):
    from downside.plans import ingest

    out = ingest.layout_raw_prices(spark, small)
    assert [f.name for f in out.schema.fields] == ["date", "ticker", "adj_close", "source_file", "loaded_at"]
    assert isinstance(out.schema["loaded_at"].dataType, T.TimestampNTZType)
    assert out.count() == spark.read.parquet(f"{small}/raw_prices.parquet").count()


def test_ingest_refuses_an_empty_replacement(spark, small, fresh_store):
    import os
    import shutil
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from downside.plans import context, ingest

    folder = tempfile.mkdtemp(prefix="downside-test-ingest-")
    shutil.copyfile(f"{small}/vendor_frames.parquet", os.path.join(folder, "vendor_frames.parquet"))
    shutil.copyfile(f"{small}/universe_pages.parquet", os.path.join(folder, "universe_pages.parquet"))
    first = ingest.ingest_vendor_prices(spark, folder).count()
    assert first > 0
    # Made-up replacement pages: none carries a member table, so the universe is empty.
    empty_pages = pa.table(
        {
            "page_id": pa.array([1], pa.int64()),
            "url": ["u"],
            "fetched_at": pa.array([dt.datetime(2025, 12, 1)], pa.timestamp("us")),
            "http_status": pa.array([200], pa.int32()),
            "html": ["<p>no members today</p>"],
        }
    )
    pq.write_table(empty_pages, os.path.join(folder, "universe_pages.parquet"))
    with pytest.raises(ValueError):
        ingest.ingest_vendor_prices(spark, folder)
    assert context.layer_store(spark, folder).read("vendor_market_prices").count() == first


def test_upsert_job_rerun_applies_nothing_twice(spark, small, fresh_store):
    from downside.plans import ingest
    from tests.compare import assert_same_rows, spark_frame

    first = spark_frame(ingest.upsert_raw_prices(spark, small))
    second = spark_frame(ingest.upsert_raw_prices(spark, small))
    assert_same_rows(second, first)
    assert_same_rows(first, spark_frame(ingest.keyed_prices(spark, small)))


def test_layout_lets_reads_skip_data(spark, small, fresh_store):
    import glob

    import pyarrow.parquet as pq

    from downside.plans import context, ingest

    ingest.layout_raw_prices(spark, small)
    store = context.layer_store(spark, small)
    folder = store.version_dir("raw_prices_by_year", store.current_version("raw_prices_by_year"))
    local = folder.replace("file:", "")
    files = glob.glob(f"{local}/year=*/*.parquet")
    one_year = [f for f in files if "/year=2015/" in f]
    assert 0 < len(one_year) < len(files) / 4
    # Row-group statistics: a one-ticker read can skip most row groups.
    groups = []
    for f in files:
        meta = pq.ParquetFile(f).metadata
        col = meta.schema.names.index("ticker")
        for i in range(meta.num_row_groups):
            st = meta.row_group(i).column(col).statistics
            if st is not None and st.has_min_max:
                groups.append((st.min, st.max))
    hits = [g for g in groups if g[0] <= "EHZL" <= g[1]]
    assert groups and len(hits) < len(groups) / 2


def _write(rows: list[dict], schema, path: str) -> None:
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def test_upsert_takes_rows_that_land_later_in_a_known_file(spark, fresh_store, tmp_path):
    import pyarrow as pa

    from downside.plans import ingest

    kinds = {"date": pa.date32(), "ticker": pa.string(), "adj_close": pa.float64(), "source_file": pa.string(), "loaded_at": pa.timestamp("us")}
    row = {"date": dt.date(2024, 1, 2), "ticker": "AAA", "adj_close": 1.0, "source_file": "eod.csv", "loaded_at": dt.datetime(2024, 1, 3)}
    folder = tmp_path / "raw_prices.parquet"
    folder.mkdir()
    _write([row], pa.schema(kinds), str(folder / "1.parquet"))
    assert ingest.upsert_raw_prices(spark, str(tmp_path)).count() == 1
    _write([row | {"ticker": "BBB", "loaded_at": dt.datetime(2024, 1, 4)}], pa.schema(kinds), str(folder / "2.parquet"))
    assert ingest.upsert_raw_prices(spark, str(tmp_path)).count() == 2


def test_a_landing_rewrites_only_its_years(spark, fresh_store, tmp_path):
    import glob

    from downside.plans import context, ingest
    from tests.compare import assert_same_rows, spark_frame
    from tests.helpers import raw_frame

    def land(*rows) -> set[str]:
        raw_frame(spark, [(dt.date(*d), t, p, "f", dt.datetime(2024, 1, n)) for d, t, p, n in rows]).write.mode("append").parquet(f"{tmp_path}/raw_prices.parquet")
        got = ingest.upsert_raw_prices(spark, str(tmp_path))
        assert_same_rows(spark_frame(got), spark_frame(ingest.keyed_prices(spark, str(tmp_path))))
        return {f.split("#")[0] for f in got.inputFiles()}

    assert ingest.upsert_raw_prices(spark, _empty_landing(spark, tmp_path)).count() == 0
    first = land(*(((year, 3, 4), t, 5.0, 1) for year in (2019, 2020, 2021) for t in ("A", "B")))
    second = land(((2020, 3, 4), "a ", 7.0, 2), ((2020, 3, 5), "A", 8.0, 2))
    assert {f.split("year=")[1][:4] for f in first - second} == {f.split("year=")[1][:4] for f in second - first} == {"2020"}
    assert land() == second
    written = glob.glob(f"{context.layer_store(spark, str(tmp_path)).root}/raw_prices_keyed/*/year=*")
    assert sorted(f[-4:] for f in written) == ["2019", "2020", "2020", "2021"]


def _empty_landing(spark, tmp_path) -> str:
    from tests.helpers import raw_frame

    raw_frame(spark, []).write.parquet(f"{tmp_path}/none/raw_prices.parquet")
    return f"{tmp_path}/none"


def test_loads_add_up_and_repeats_add_nothing(spark, fresh_store, tmp_path, monkeypatch):
    import pyarrow as pa

    from downside.plans import context, ingest

    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    path = str(tmp_path / "load_lines.parquet")

    def stored() -> int:
        ingest.load_price_files(spark, str(tmp_path)).count()
        spark.catalog.refreshByPath(path)
        table = context.ingested_store(spark, str(tmp_path)).read("raw_market_prices")
        assert table.columns == ["date", "ticker", "adj_close"]
        return table.count()

    _write([{"file_name": "a.csv", "line_no": 1, "line": "2024-01-02,AAA,1.5"}], schema, path)
    assert [stored(), stored()] == [1, 1]
    _write([{"file_name": "b.csv", "line_no": 1, "line": "2024-01-02,BBB,2.5\r"}, {"file_name": "b.csv", "line_no": 2, "line": "2024-01-02,BBB,2.5\r\r"}], schema, path)
    assert stored() == 2
    store = context.ingested_store(spark, str(tmp_path))
    before = store.current_version("raw_market_prices")
    _write([{"file_name": "a.csv", "line_no": n, "line": f"2024-01-0{n},AAA,1.5"} for n in (1, 2)], schema, path)
    assert stored() == 3 and store.read("load_quarantine").count() == 1
    assert store.current_version("raw_market_prices").startswith(before + ",")  # what was there is not written again
    monkeypatch.setattr(ingest, "MOST_ADDITIONS", 2)
    _write([{"file_name": "c.csv", "line_no": 1, "line": "2024-01-02,CCC,3"}], schema, path)
    assert [stored(), stored()] == [4, 4] and "," not in store.current_version("raw_market_prices")


def test_scan_and_counts_by_hand(spark, tmp_path):
    from downside.plans import ingest

    day, landed = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3)
    prices = [(day, "AAA", 1.0), (day, "bb-b", None), (day, "bb-b", None), (day, "AAA ", 3.0), (day, "ZZZ", 4.0)]
    prices += [(dt.date(2009, 12, 31), "AAA", 5.0), (dt.date(2010, 1, 1), "aaa", float("inf")), (None, "AAA", 6.0), (day, None, 7.0)]
    raw_frame(spark, [(*row, "f", landed) for row in prices]).write.parquet(f"{tmp_path}/raw_prices.parquet")
    pages_seen = [(1, "u", landed, 200, FACTS + MEMBERS + CHANGES), (2, "v", landed, 404, None)]
    spark.createDataFrame(pages_seen, UNIVERSE_PAGES).write.parquet(f"{tmp_path}/universe_pages.parquet")
    got = ingest.scan_prices(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [prices[0], prices[1], prices[2], prices[6]]))

    closes = [[1.0, float("nan"), 3.0, 4.0], None]
    rows = [(n, landed, dt.datetime(2024, 1, 2), ["AAA", "BB.B", "bb.b", "ZZZ"], close, close, close, close, None) for n, close in enumerate(closes)]
    names = ["batch_id", "requested_at", "bar_date", "symbols", "close", "open", "high", "low", "volume"]
    spark.createDataFrame([tuple(dict(zip(names, row))[f.name] for f in VENDOR_FRAMES) for row in rows], VENDOR_FRAMES).write.parquet(f"{tmp_path}/vendor_frames.parquet")
    assert tuple(ingest.ingest_counts(spark, str(tmp_path)).first()) == (3, 2)  # three member rows; AAA and one close of BB-B
