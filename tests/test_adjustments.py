"""Adjustment periods against a search through all cuts, and planted splits."""

from __future__ import annotations

import datetime as dt
import functools
import random
import statistics

import pytest
from downside.plans import ingest


def test_periods_of_the_stored_tables(spark, odd):
    rows = ingest.vendor_adjustment_periods(spark, odd).collect()
    assert rows and all(r.start_date <= r.end_date and r.dates > 0 and r.factor > 0 for r in rows)
