"""Holdings followed over four run dates, worked out by hand.  The funds, lots and prices are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators import prices, snapshot, tracking
from tests.test_restartable import LOT_SCHEMA, RESP_SCHEMA

D1, D2, D3, D4 = (dt.date(2026, 5, d) for d in (4, 5, 6, 7))
# Money doubles fund F on D2.  On D3 it sells BBB and adds to CCC.  On D4 only G delivers.
BOOK = {
    (D1, "F"): {"AAA": (10, 25), "BBB": (20, 25), "CCC": (40, 25), "DDD": (5, 25)},
    (D2, "F"): {"AAA": (20, 25), "BBB": (40, 25), "CCC": (80, 25), "DDD": (10, 25)},
    (D3, "F"): {"AAA": (20, 25), "CCC": (90, 50), "DDD": (10, 25)},
    (D4, "G"): {"AAA": (7, 40), "USD": (1, 60)},
}


@pytest.fixture(scope="module")
def lots(spark):
    rows = [(day, fund, ticker, ticker, float(shares), 1.0, float(weight), f"{fund}-{day}", i, dt.datetime.combine(day, dt.time(18)))
            for (day, fund), held in BOOK.items() for i, (ticker, (shares, weight)) in enumerate(held.items())]
    return spark.createDataFrame(rows, LOT_SCHEMA)


def test_periods_end_with_a_sale_and_outlast_missing_loads(lots):
    found = {tuple(r) for r in tracking.holding_periods(lots).filter("Holding_Ticker in ('AAA', 'BBB')").collect()}
    assert found == {
        ("F", "AAA", D1, D4, 4, 10.0, 20.0, 20.0, False, True),
        ("F", "BBB", D1, D2, 2, 20.0, 40.0, 40.0, False, False),
        ("G", "AAA", D4, D4, 1, 7.0, 7.0, 7.0, False, True)}


def test_money_that_enters_a_fund_is_no_trade(lots):
    found = {tuple(r)[:1] + tuple(r)[3:] for r in tracking.active_trades(snapshot.snapshot(lots), lots).collect()}
    assert found == {
        (D2, "AAA", 20.0, 10.0, 2.0, 10.0, 0.0), (D2, "BBB", 40.0, 20.0, 2.0, 20.0, 0.0),
        (D2, "CCC", 80.0, 40.0, 2.0, 40.0, 0.0), (D2, "DDD", 10.0, 5.0, 2.0, 5.0, 0.0),
        (D3, "BBB", 0.0, 40.0, 1.0, 0.0, -40.0), (D3, "CCC", 90.0, 80.0, 1.0, 0.0, 10.0)}


def test_streaks_break_when_nothing_changes(spark, lots):
    closes = zip((D1, D2, D3, D4), (1.0, 2.0, 4.0, 3.0))
    responses = spark.createDataFrame([(i, day, dt.datetime.combine(day, dt.time(22)), 200, f'{{"results":[{{"T":"AAA","c":{close},"v":5}}]}}')
                                       for i, (day, close) in enumerate(closes)], RESP_SCHEMA)
    found = tracking.accumulation_streaks(snapshot.snapshot(lots), lots, prices.load_prices(responses)).collect()
    assert {tuple(r) for r in found} == {
        ("AAA", D1, D2, "up", 1, 10.0, 1.0), ("AAA", D3, D4, "up", 1, 7.0, -0.25),
        ("BBB", D1, D2, "up", 1, 20.0, None), ("BBB", D2, D3, "down", 1, -40.0, None),
        ("CCC", D1, D3, "up", 2, 50.0, None), ("DDD", D1, D2, "up", 1, 5.0, None)}


def test_overlap_leaves_cash_out(lots):
    found = tracking.fund_overlap(snapshot.snapshot(lots, [D4])).collect()
    assert [tuple(r) for r in found] == [("F", "G", 1, 0.25)]
