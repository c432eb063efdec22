"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

LANDED = ("raw_prices", "universe_pages", "vendor_frames", "load_lines")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("3seq", tuple(_norm(x) for x in v))
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        return ("4t", v.isoformat()[:26].replace("T", " "))
    if isinstance(v, bool):
        return ("5b", int(v))
    if isinstance(v, int):
        return ("2num", float(v))
    return ("6s", str(v))


def _close(a, b, rel, abs_):
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        x, y = a[1], b[1]
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    if a[0] == "3seq":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel, abs_) for p, q in zip(a[1], b[1]))
    return a == b


def _raw(v):
    if isinstance(v, float) or (isinstance(v, int) and not isinstance(v, bool)):
        return ("2num", float(v)) if not (isinstance(v, float) and math.isnan(v)) else ("1nan",)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return ("3seq", tuple(_raw(x) for x in seq))
    return _norm(v)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    """Rows sorted by a rounded key, each kept with its exact values."""
    keyed = [
        (tuple(_norm(v) for v in row), tuple(_raw(v) for v in row))
        for row in df[list(columns)].itertuples(index=False, name=None)
    ]
    keyed.sort(key=lambda kv: kv[0])
    return [raw for _, raw in keyed]


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel=1e-7, abs_=1e-9):
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    assert len(spark_pdf) == len(ref_pdf), (len(spark_pdf), len(ref_pdf))
    left, right = rows_of(spark_pdf, spark_pdf.columns), rows_of(ref_pdf, ref_pdf.columns)
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_frame(df) -> pd.DataFrame:
    """Collect a small Spark result with Python objects (dates stay dates)."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True).values() for r in rows], columns=df.columns, dtype=object)
