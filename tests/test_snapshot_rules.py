"""Snapshot, change and report rules on small hand-made lot tables.

All fund and security rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators import changes, prices, snapshot

D1, D2, D3 = dt.date(2026, 5, 4), dt.date(2026, 5, 5), dt.date(2026, 5, 6)
T = dt.datetime
LOT_SCHEMA = ("Snapshot_Date date, ETF_Ticker string, Holding_Ticker string, "
              "Holding_Name string, Shares double, Market_Value double, "
              "Weight_Percent double, source_path string, line_no long, loaded_at timestamp")


def lots(spark, rows):
    return spark.createDataFrame(rows, LOT_SCHEMA)


def lot(d, fund, tick, shares, value=None, line=1, load=None, name="N", w=1.0):
    load = load or T(d.year, d.month, d.day, 18)
    return (d, fund, tick, name, shares, value, w, f"{fund}-{d}.csv", line, load)


@pytest.fixture(scope="module")
def book(spark):
    rows = [
        lot(D1, "FA", "aaa ", 10.0, 100.0, 1),
        lot(D1, "FA", "BBB", 5.0, 50.0, 2),
        lot(D1, "FB", "AAA", 30.0, 300.0, 1),
        # FA reruns D2: the later load replaces the earlier one
        lot(D2, "FA", "AAA", 1.0, 10.0, 1, T(2026, 5, 5, 18)),
        lot(D2, "FA", "AAA", 12.0, 130.0, 1, T(2026, 5, 5, 20)),
        lot(D2, "FA", "AAA", 12.0, 130.0, 1, T(2026, 5, 5, 20)),   # exact copy
        lot(D2, "FA", "CCC", float("inf"), 1.0, 2, T(2026, 5, 5, 20)),
        lot(D2, "FA", "DDD", float("nan"), 1.0, 3, T(2026, 5, 5, 20)),
        lot(D2, "FA", "EEE", 0.0, 1.0, 4, T(2026, 5, 5, 20)),
        # FB has no load on D2 and D3: carried forward
        lot(D3, "FA", "AAA", 12.0, 144.0, 1),
        lot(D3, "FA", "AAA", 3.0, 36.0, 2),
    ]
    return lots(spark, rows)


def test_carry_forward_and_rerun(book):
    snap = snapshot.snapshot(book).collect()
    by_date = {}
    for r in snap:
        by_date.setdefault(r.Snapshot_Date, []).append((r.ETF_Ticker, r.Holding_Ticker, r.Shares))
    assert sorted(by_date[D1]) == [("FA", "AAA", 10.0), ("FA", "BBB", 5.0), ("FB", "AAA", 30.0)]
    assert sorted(by_date[D2]) == [("FA", "AAA", 12.0), ("FB", "AAA", 30.0)]
    assert sorted(by_date[D3]) == [("FA", "AAA", 3.0), ("FA", "AAA", 12.0), ("FB", "AAA", 30.0)]


def test_ratios_sum_to_one(book):
    ratios = snapshot.contribution_ratio(snapshot.snapshot(book))
    assert snapshot.check_ratio_sums(ratios).count() == 0
    r = {(x.Snapshot_Date, x.ETF_Ticker): x.Contribution_Ratio
         for x in ratios.filter("Holding_Ticker = 'AAA'").collect()}
    assert r[(D2, "FA")] == pytest.approx(12 / 42)


def test_coverage_gaps(book):
    gaps = {(r.Snapshot_Date, r.ETF_Ticker): (r.Source_Date, r.Days_Carried)
            for r in snapshot.coverage_gaps(book).collect()}
    assert gaps == {(D2, "FB"): (D1, 1), (D3, "FB"): (D1, 2)}


def test_position_delta_opens_exits_and_resizes(book):
    today, prev = snapshot.snapshot(book, [D3]), snapshot.snapshot(book, [D1])
    d = {(r.ETF_Ticker, r.Holding_Ticker): (r.Shares_Today, r.Shares_Prev, r.Delta_Shares)
         for r in changes.position_delta(today, prev).collect()}
    assert d == {("FA", "AAA"): (15.0, 10.0, 5.0), ("FA", "BBB"): (0.0, 5.0, -5.0)}


def test_tiny_change_rounds_away(spark):
    rows = [lot(D1, "F", "X", 100.0), lot(D2, "F", "X", 100.00001),
            lot(D1, "F", "Y", 60.0, line=2), lot(D1, "F", "Y", 40.0, line=3),
            lot(D2, "F", "Y", 100.0, line=2)]
    b = lots(spark, rows)
    out = changes.position_delta(snapshot.snapshot(b, [D2]), snapshot.snapshot(b, [D1]))
    assert out.count() == 0


def test_all_days_sum_to_net_change(book):
    per_pair = changes.position_changes_all_days(snapshot.snapshot(book))
    total = {(r.ETF_Ticker, r.Holding_Ticker): r.s for r in
             per_pair.groupBy("ETF_Ticker", "Holding_Ticker").agg({"Delta_Shares": "sum"})
             .withColumnRenamed("sum(Delta_Shares)", "s").collect()}
    assert total[("FA", "AAA")] == pytest.approx(5.0)
    assert total[("FA", "BBB")] == pytest.approx(-5.0)
    assert ("FB", "AAA") not in total


def test_signals_multiply_repeated_lots_and_label(spark):
    rows = [lot(D1, "F", "X", 10.0, 100.0, 1), lot(D1, "F", "X", 10.0, 100.0, 2),
            lot(D2, "F", "X", 20.0, 200.0, 1), lot(D2, "F", "X", 30.0, 330.0, 2)]
    b = lots(spark, rows)
    sig = changes.price_volume_signals(snapshot.snapshot(b, [D1]), snapshot.snapshot(b, [D2]))
    got = sorted((r.Delta_Shares, r.Flow_Signal) for r in sig.collect())
    assert got == [(10.0, "5_no_clear_signal"), (10.0, "5_no_clear_signal"),
                   (20.0, "1_buy_into_strength"), (20.0, "1_buy_into_strength")]


def test_price_date_falls_back_and_unpriced_ticker_keeps_row(spark):
    body = '{"results":[{"T":"AAA","c":2.0,"v":10}]}'
    resp = spark.createDataFrame([
        (1, dt.date(2026, 5, 1), T(2026, 5, 1, 22), 200, body),
        (2, dt.date(2026, 5, 4), T(2026, 5, 4, 22), 429, "Too Many Requests"),
        (3, dt.date(2026, 5, 2), T(2026, 5, 2, 22), 200, '{"resultsCount":0}'),
    ], "response_id long, Price_Date date, requested_at timestamp, status int, body string")
    bars = prices.load_prices(resp)
    assert bars.count() == 1
    b = lots(spark, [lot(D1, "F", "AAA", 3.0, 99.0, 1), lot(D1, "F", "ZZZ", 4.0, 8.0, 2)])
    priced = {r.Holding_Ticker: r for r in
              prices.enrich_prices(snapshot.snapshot(b), bars).collect()}
    assert priced["AAA"].Price_Date == dt.date(2026, 5, 1)
    assert priced["AAA"].Market_Value == 6.0 and priced["AAA"].Reported_Market_Value == 99.0
    assert priced["ZZZ"].Market_Value is None and priced["ZZZ"].Price is None
    again = prices.enrich_prices(prices.enrich_prices(snapshot.snapshot(b), bars), bars)
    assert sorted(again.columns) == sorted(prices.enrich_prices(snapshot.snapshot(b), bars).columns)


def test_lag_examples(spark):
    from fundlens.functions.expressions import business_day_lag
    df = spark.createDataFrame([(dt.date(2026, 5, 6),), (dt.date(2026, 5, 4),),
                                (dt.date(2026, 5, 1),), (dt.date(2026, 5, 8),), (None,)],
                               "a date")
    got = [r.lag for r in df.select(business_day_lag("a", snapshot.lit_date(
        dt.date(2026, 5, 7))).alias("lag")).collect()]
    assert got == [1, 3, 4, -1, 999]


def test_value_attribution_adds_up(spark):
    body1 = '{"results":[{"T":"X","c":10.0},{"T":"Y","c":4.0}]}'
    body2 = '{"results":[{"T":"X","c":12.0},{"T":"Y","c":5.0},{"T":"Z","c":2.0}]}'
    resp = spark.createDataFrame([
        (1, D1, T(2026, 5, 4, 22), 200, body1), (2, D2, T(2026, 5, 5, 22), 200, body2),
    ], "response_id long, Price_Date date, requested_at timestamp, status int, body string")
    bars = prices.load_prices(resp)
    b = lots(spark, [lot(D1, "F", "X", 10.0), lot(D1, "F", "Y", 3.0, line=2),
                     lot(D2, "F", "X", 15.0), lot(D2, "F", "Z", 7.0, line=3)])
    out = {r.Holding_Ticker: r for r in changes.value_attribution(
        snapshot.snapshot(b, [D2]), snapshot.snapshot(b, [D1]), bars, D2, D1).collect()}
    x = out["X"]
    assert (x.Share_Effect, x.Price_Effect, x.Value_Change) == (50.0, 30.0, 80.0)
    y = out["Y"]
    assert y.Value_Change == -12.0 and y.Share_Effect + y.Price_Effect == y.Value_Change
    assert out["Z"].Price_Prev is None and out["Z"].Value_Today == 14.0


def test_ownership_top_fund_ties_go_to_smallest_id(spark):
    b = lots(spark, [lot(D1, "FZ", "X", 5.0, line=1), lot(D1, "FA", "X", 2.0, line=1),
                     lot(D1, "FA", "X", 3.0, line=2), lot(D1, "FM", "X", 1.0, line=1)])
    r = snapshot.ownership_concentration(snapshot.snapshot(b)).first()
    assert (r.Holders, r.Total_Market_Shares, r.Top_Fund) == (3, 11.0, "FA")
    assert r.Top_Fund_Share == pytest.approx(5 / 11)
    approx = snapshot.approx_holder_counts(snapshot.snapshot(b)).first()
    assert approx.Approx_Holders == 3


def test_freshness_trend_counts_latest_report_per_run(spark):
    from fundlens.operators.quality import freshness_trend
    t1, t2 = T(2026, 5, 4, 20), T(2026, 5, 4, 22)
    rep = spark.createDataFrame([
        (D1, "F", None, None, "read_failed", 0, t1),
        (D1, "F", D1, D1, "fresh", 10, t2),
        (D2, "F", D1, D1, "stale", 5, t1),
        (D2, "F", None, D1, "unknown", 7, t1),
        (D3, "G", None, None, "missing_ticker_column", 0, t1),
    ], "Report_Date date, ETF_Ticker string, File_Date date, Expected_Date date, "
       "Status string, Row_Count long, loaded_at timestamp")
    got = {r.ETF_Ticker: r for r in freshness_trend(rep).collect()}
    f = got["F"]
    assert (f.Runs, f.Fresh, f.Stale, f.Unknown, f.Failed) == (2, 1, 0, 1, 0)
    assert (f.Last_Report_Date, f.Last_Status) == (D2, "unknown")
    assert (got["G"].Runs, got["G"].Failed) == (1, 1)
