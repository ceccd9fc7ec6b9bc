"""The signals report is written by many tasks, as repeated lots multiply in it."""

import datetime as dt

from fundlens.operators import changes

P, D = dt.date(2026, 5, 4), dt.date(2026, 5, 5)


def test_signals_of_all_days_shuffle_lots_once(spark):
    days = [P + dt.timedelta(days=i) for i in range(10)]
    rows = [(d, "AAAA", "X", 100.0 + 7 * i + lot, 1000.0 + i) for i, d in enumerate(days) for lot in range(1 + i % 3)]
    snap = spark.createDataFrame(rows, "Snapshot_Date date, ETF_Ticker string, Holding_Ticker string, Shares double, Market_Value double")
    found = changes.signals_all_days(snap)
    want = []
    for before, day in zip(days, days[1:]):
        pair = changes.price_volume_signals(*[snap.filter(snap.Snapshot_Date == d) for d in (before, day)])
        want += [(day, before, *row) for row in pair.collect()]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "Holding_Ticker" in line]
