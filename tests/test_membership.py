"""Index membership over time, and what it changes in yearly figures.  All pages and prices are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from downside.operators.analytics import survivorship_bias

MEMBERS = (
    "<table><tr><th>Symbol</th><th>Security</th><th>Date added</th></tr>"
    "<tr><td>BRK.B</td><td>b</td><td>2012-03-01</td></tr><tr><td>abc</td><td>a</td><td>n/a</td></tr>"
    "<tr><td></td><td>none</td><td>2011-01-01</td></tr><tr><td>SHORT</td></tr></table>"
)
CHANGES = (
    "<table><tr><th>Date</th><th>Symbol</th><th>Removed</th></tr>"
    "<tr><td>2020-05-04</td><td>ABC</td><td>old.a</td></tr><tr><td>2019-02-30</td><td>X</td><td>BAD</td></tr>"
    "<tr><td>2018-01-02</td><td>Y</td><td>ABC</td></tr><tr><td>2017-01-02</td><td>Z</td><td></td></tr>"
    "<tr><td></td><td>Z</td><td>UNDATED</td></tr></table>"
)


def test_both_sides_of_survivorship(spark):
    membership = [("NEW", dt.date(2020, 7, 1), None), ("GONE", None, dt.date(2020, 7, 1)), ("OLD", None, None)]
    rows = [(dt.date(2020, month, 1), t, r, int(r < -0.05)) for month in (6, 7) for t, r in (("NEW", 0.1), ("GONE", -0.2), ("OLD", 0.0), ("OTHER", 9.0))]
    rows += [(dt.date(2021, 1, 1), "GONE", 0.5, 0), (dt.date(2021, 1, 1), "OLD", None, 0), (dt.date(2022, 1, 1), "NEW", float("nan"), 0)]
    labels = spark.createDataFrame(rows, "date date, ticker string, future_return_10d double, risk_event int")
    known = spark.createDataFrame(membership, "ticker string, member_from date, member_until date")
    (year,) = survivorship_bias(labels, known).collect()
    # today: NEW and OLD in both months; then: GONE and OLD in June, NEW and OLD in July
    assert tuple(year) == (2020, 4, 0.0, pytest.approx(0.05), 4, 0.25, pytest.approx(-0.025))
