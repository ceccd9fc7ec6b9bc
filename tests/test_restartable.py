"""Restart and exactly-once behaviour of the incremental jobs and streams.

Responses, files and lots below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlens.operators import prices
from fundlens.plans.cleaning import plan_clean
from fundlens.streaming import streams

T = dt.datetime
RESP_SCHEMA = "response_id long, Price_Date date, requested_at timestamp, status int, body string"


def _responses(spark):
    b = '{{"results":[{{"T":"{t}","c":{c},"v":5}}]}}'
    return spark.createDataFrame([
        (1, dt.date(2026, 5, 1), T(2026, 5, 1, 22), 200, b.format(t="AAA", c=1.5)),
        (2, dt.date(2026, 5, 4), T(2026, 5, 4, 22), 200, b.format(t="BBB", c=2.5)),
        (3, dt.date(2026, 5, 1), T(2026, 5, 6, 9), 200, b.format(t="CCC", c=3.5)),
        (4, dt.date(2026, 5, 5), T(2026, 5, 6, 10), 500, "oops"),
    ], RESP_SCHEMA)


def test_bars_stream_restart_is_exactly_once(spark, tmp_path):
    resp = _responses(spark)
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    resp.filter("response_id <= 2").coalesce(1).write.parquet(f"{landing}/a")

    def run():
        streams.run_bars_stream(spark, f"{landing}/*", resp.schema, f"{base}/bars",
                                f"{base}/ckpt", max_files_per_trigger=1)

    run()
    resp.filter("response_id > 2").coalesce(1).write.parquet(f"{landing}/b")
    run()
    run()
    got = spark.read.parquet(f"{base}/bars").select("response_id", "Ticker", "Price")
    want = prices.load_prices(resp).select("response_id", "Ticker", "Price")
    assert sorted(got.collect()) == sorted(want.collect())


FILE_SCHEMA = ("file_id long, path string, run_date date, fetched_at timestamp, length long, "
               "content binary")


def _files(spark):
    def f(i, name, body, hour):
        data = body.encode()
        return (i, f"in/2026-05-07/{name}", dt.date(2026, 5, 7), T(2026, 5, 7, hour),
                len(data), bytearray(data))
    return spark.createDataFrame([
        f(1, "AAAA.csv", "As of 2026-05-06\nTicker,Name,Shares\nX,x,1\nY,y,2\n", 1),
        f(2, "BBBB.csv", "Ticker,Shares\nZ,3\n", 2),
        f(3, "CCCC.csv", "Ticker,Name,Shares\n", 3),
    ], FILE_SCHEMA)


LOT_SCHEMA = ("Snapshot_Date date, ETF_Ticker string, Holding_Ticker string, "
              "Holding_Name string, Shares double, Market_Value double, "
              "Weight_Percent double, source_path string, line_no long, loaded_at timestamp")
HIST_SCHEMA = ("Record_Date date, Holding_Ticker string, Total_Market_Shares double, "
               "Price double, Open double, High double, Low double, Volume double, VWAP double")


def test_dated_write_replaces_only_its_dates(spark, tmp_path):
    from fundlens.sources.sinks import write_snapshot
    d1, d2 = dt.date(2026, 5, 4), dt.date(2026, 5, 5)
    schema = "Snapshot_Date date, k string, v double"
    path = str(tmp_path / "snap")
    first = spark.createDataFrame([(d1, "a", 1.0), (d1, "b", 2.0), (d2, "a", 3.0)], schema)
    counts = {r.Snapshot_Date: r.Rows for r in write_snapshot(first, path).collect()}
    assert counts == {d1: 2, d2: 1}
    rerun = spark.createDataFrame([(d2, "a", 9.0), (d2, "c", 4.0)], schema)
    counts = {r.Snapshot_Date: r.Rows for r in write_snapshot(rerun, path).collect()}
    assert counts == {d2: 2}
    again = write_snapshot(rerun, path)
    assert {r.Snapshot_Date: r.Rows for r in again.collect()} == {d2: 2}
    stored = sorted((r.Snapshot_Date, r.k, r.v) for r in spark.read.parquet(path).collect())
    assert stored == [(d1, "a", 1.0), (d1, "b", 2.0), (d2, "a", 9.0), (d2, "c", 4.0)]


def test_exported_report_reads_back_in_order(spark, tmp_path):
    import csv as pycsv
    from fundlens.sources.sinks import export_csv, read_lines
    rows = [("F1", "A,B", 1.5, None), ("F2", 'say "x"', -2.25, 3.0), ("F3", "", 1e-7, 1e12)]
    df = spark.createDataFrame(rows, "fund string, name string, x double, y double")
    df = df.orderBy(F.col("x").desc())
    path = export_csv(df, str(tmp_path / "reports"), "holdings_delta_report.csv")
    lines = read_lines(spark, path).orderBy("line_no").collect()
    assert lines[0].text == "fund,name,x,y" and lines[0].file_name == "holdings_delta_report.csv"
    with open(path.replace("file:", ""), newline="", encoding="utf-8") as fh:
        back = list(pycsv.reader(fh))[1:]
    want = sorted(rows, key=lambda r: -r[2])
    assert [r[0] for r in back] == [w[0] for w in want]
    assert [r[1] for r in back] == [w[1] for w in want]
    assert [float(r[2]) for r in back] == [w[2] for w in want]
    assert [None if r[3] == "" else float(r[3]) for r in back] == [w[3] for w in want]


def test_a_report_of_many_parts_is_one_ordered_file(spark, tmp_path):
    from fundlens.sources.sinks import export_csv
    rows = spark.range(5000).selectExpr("id", "concat('line\r', id, '\n\"end\"') as text").repartition(7).orderBy(F.desc("id"))
    for _ in range(2):  # a repeated export replaces the first
        path = export_csv(rows, str(tmp_path / "r"), "big.csv")
    with open(path.replace("file:", ""), newline="", encoding="utf-8") as file:
        text = file.read()
    assert text == "id,text\n" + "".join(f'{i},"line\r{i}\n""end"""\n' for i in range(4999, -1, -1))
    assert [f.name for f in (tmp_path / "r").iterdir() if not f.name.endswith(".crc")] == ["big.csv"]
    assert export_csv(rows.filter("id < 0"), str(tmp_path / "r"), "none.csv").endswith("none.csv")
    assert (tmp_path / "r" / "none.csv").read_text() == "id,text\n"
