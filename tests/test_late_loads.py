"""Histories kept current while loads arrive late, again or empty.  All lots are made up for these tests."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest

from fundlens.operators import snapshot
from tests.test_restartable import HIST_SCHEMA, LOT_SCHEMA

D1, D2, D3 = dt.date(2026, 5, 1), dt.date(2026, 5, 4), dt.date(2026, 5, 5)


def lot(day, fund, ticker, shares, line, loaded_day, hour=18):
    loaded = dt.datetime(2026, 5, loaded_day, hour)
    return (day, fund, ticker, "n", shares, 1.0, 1.0, f"{fund}-{day}-{loaded}", line, loaded)


# In order of arrival.  The second load of F for D2 has no valid shares left, so nothing of
# F stays on D2, and the second load for D1 lacks BBB.
ARRIVALS = [
    [lot(D1, "F", "AAA", 1.0, 1, 1), lot(D1, "F", "BBB", 2.0, 2, 1)],
    [lot(D2, "F", "AAA", 5.0, 1, 4)],
    [lot(D3, "G", "CCC", 7.0, 1, 5), lot(D3, "F", "AAA", 3.0, 1, 5)],
    [lot(D2, "F", "AAA", None, 1, 6)],
    [lot(D1, "F", "AAA", 4.0, 1, 7)],
]


def stored(spark):
    return spark.createDataFrame([(D1, "OLD", 5.0, None, None, None, None, None, None)], HIST_SCHEMA)


def all_lots(spark):
    return spark.createDataFrame([row for rows in ARRIVALS for row in rows], LOT_SCHEMA)


def totals(history):
    return {(r.Record_Date, r.Holding_Ticker): r.Total_Market_Shares for r in history.collect()}


def test_a_late_first_load_counts_from_the_evening_it_arrived(spark):
    lots = spark.createDataFrame([lot(D1, "F", "A", 1.0, 1, 4), lot(D2, "G", "A", 1.0, 1, 4), lot(D3, "G", "A", 1.0, 1, 9)], LOT_SCHEMA)
    found = {(r.Snapshot_Date, r.ETF_Ticker, r.Source_Date) for r in snapshot.fund_sources_that_evening(lots).collect()}
    assert found == {(D2, "F", D1), (D3, "F", D1), (D2, "G", D2), (D3, "G", D2)}
