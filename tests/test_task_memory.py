"""No task holds all rows it reads in a hash table, however large its part of the lots."""

import datetime as dt

import pytest

from fundlens.operators import audits, snapshot, tracking

DAYS = [dt.date(2026, 5, 4), dt.date(2026, 5, 5)]


@pytest.fixture(scope="module")
def lots(spark):
    rows = [(d, "AAAA", t, t, 10.0, 20.0, 1.0, f"{d}.csv", i, dt.datetime(d.year, d.month, d.day, 6))
            for d, held in zip(DAYS, ("XXY", "XZ")) for i, t in enumerate(held)]
    return spark.createDataFrame(rows + rows[:1], "Snapshot_Date date, ETF_Ticker string, Holding_Ticker string, Holding_Name string, "
                                 "Shares double, Market_Value double, Weight_Percent double, source_path string, line_no long, "
                                 "loaded_at timestamp")


def _hashed_by_line(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [x for x in plan.splitlines() if " HashAggregate(keys=" in x and "line_no" in x.split("functions=")[0]]


def test_load_audit_sorts_lines(spark, lots):
    reports = spark.createDataFrame([], "Report_Date date, ETF_Ticker string, Status string, Row_Count long, loaded_at timestamp")
    out = audits.audit_loads(lots, reports)
    assert not _hashed_by_line(out)
    got = {r.Run_Date: (r.Stored_Rows, r.Lost_Securities, r.New_Securities) for r in out.collect()}
    assert got == {DAYS[0]: (3, None, None), DAYS[1]: (2, 1, 1)}


def test_holding_periods_sort_lines(lots):
    out = tracking.holding_periods(lots)
    assert not _hashed_by_line(out)
    got = {r.Holding_Ticker: (r.Run_Dates, r.First_Shares, r.Last_Shares) for r in out.collect()}
    assert got == {"X": (2, 20.0, 10.0), "Y": (1, 10.0, 10.0), "Z": (1, 10.0, 10.0)}


def test_holder_sketches_grow_with_the_holders(lots):
    """A sketch of fixed size takes over ten kilobytes for every security and date."""
    out = snapshot.approx_holder_counts(snapshot.snapshot(lots))
    assert "approx_count_distinct" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.Approx_Holders for r in out.collect()} == {1}
