"""Cleaning rules on small, hand-made provider files.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from fundlens.plans.cleaning import plan_clean
from fundlens.sources import raw_files
from fundlens.streaming import streams

RUN = dt.date(2026, 5, 7)  # a Thursday: the expected as-of date is 2026-05-06

GROWTH = (
    "\ufeffExample Growth Fund\r\n"
    'Fund Holdings as of,"May 06, 2026"\r\n'
    "\r\n"
    "Ticker,Name,Market Value,Weight (%),Notional Value,Quantity\r\n"
    'aaa,"Alpha, Inc.","$1,000.00",50%,999,100\r\n'
    'AAA,"Alpha, Inc.",500,25,999,50\r\n'
    "BBB,Beta Uranium,n.a.,25,999,10.5\r\n"
    "CCC,Short position,-50,-1,999,-5\r\n"
    "XCASH,Cash sweep,10,0,10,10\r\n"
    "DDD,Too many fields,1,1,1,1,1\r\n"
    "Total,,1500,100,,160.5\r\n"
).encode("utf-8")


def _xlsx(rows: list[list[str | None]]) -> bytes:
    """A minimal workbook with inline strings on its first sheet."""
    def col(i):
        return chr(65 + i)
    body = []
    for r, cells in enumerate(rows, start=1):
        cs = "".join(f'<c r="{col(i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                     for i, v in enumerate(cells) if v is not None)
        body.append(f'<row r="{r}">{cs}</row>')
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/'
             'spreadsheetml/2006/main"><sheetData>' + "".join(body) + "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


FILES = [
    (1, "in/2026-05-07/ABCD growth.csv", GROWTH),
    (2, "in/2026-05-07/EFGH.csv",
     b"Date: 05-May-2026\nSymbol;Description;Quantity;Value;Weighting\n"
     b"X1;One;10;100;1.5\nX2;Two;0;50;2\n"),
    (3, "in/2026-05-07/IJKL data.csv",
     b'Ticker,Name,Shares\nQ1,"multi\nline name",5\nQ2,NA,7\n'),
    (4, "in/2026-05-07/MNOP header only.csv", b"Ticker,Name,Shares,Market Value,Weight\n"),
    (5, "in/2026-05-07/QRST no ticker.csv", b"As of 2026-05-08\nName,Shares,Value\nP1,10,100\n"),
    (6, "in/2026-05-07/UVWX.xlsx",
     _xlsx([["Some Fund"], ["As of 2026-05-06"], [],
            ["Ticker", "Security Name", "Shares", "Market Value", "Weight"],
            ["WB1", "Workbook One", "12", "120", "3.5"]])),
    (7, "in/2026-05-07/YZAB legacy.xls", b"\xd0\xcf\x11\xe0" + b"0" * 300),
    (8, "in/2026-05-07/download_log.csv", b"a,b\n1,2\n"),
    (9, "in/2026-05-07/CDEF.CSV", b"Ticker\tIdentifier\tShares\nT1\tID1\t3\n"),
]


@pytest.fixture(scope="module")
def run(spark):
    rows = [(i, p, RUN, dt.datetime(2026, 5, 7, 6, 0), len(c), bytearray(c))
            for i, p, c in FILES]
    files = spark.createDataFrame(
        rows, "file_id long, path string, run_date date, fetched_at timestamp, "
              "length long, content binary")
    return plan_clean(files)


def test_header_and_records_of_growth_file(run):
    h = {r.file_id: (r.header_line_no, r.best_score) for r in run.headers.collect()}
    assert h[1] == (3, 6)
    lots = run.lots.filter("file_id = 1").orderBy("line_no").collect()
    assert [r.Holding_Ticker for r in lots] == ["aaa", "AAA", "BBB"]
    assert [r.Market_Value for r in lots] == [1000.0, 500.0, 0.0]
    assert [r.Shares for r in lots] == [100.0, 50.0, 10.5]
    assert lots[0].Holding_Name == "Alpha, Inc."
    assert lots[0].Weight_Percent == 50.0
    assert {r.ETF_Ticker for r in lots} == {"ABCD"}


def test_download_log_is_not_a_data_file(run):
    assert 8 not in {r.file_id for r in run.fund_ids.collect()}


def test_semicolon_layout_and_zero_shares(run):
    lots = run.lots.filter("file_id = 2").collect()
    assert [(r.Holding_Ticker, r.Shares, r.Market_Value, r.Weight_Percent)
            for r in lots] == [("X1", 10.0, 100.0, 1.5)]


def test_quoted_line_break_and_null_tokens(run):
    lots = {r.Holding_Ticker: r for r in run.lots.filter("file_id = 3").collect()}
    assert lots["Q1"].Holding_Name == "multi\nline name"
    assert lots["Q2"].Holding_Name is None
    assert lots["Q1"].line_no == 1 and lots["Q2"].line_no == 3


def test_identifier_left_of_ticker_wins(run):
    lots = run.lots.filter("file_id = 9").collect()
    assert [r.Holding_Ticker for r in lots] == ["T1"]


def test_workbook_rows(run):
    lots = run.lots.filter("file_id = 6").collect()
    assert [(r.Holding_Ticker, r.Holding_Name, r.Shares) for r in lots] == [
        ("WB1", "Workbook One", 12.0)]


def test_freshness_statuses_and_order(run):
    rows = run.freshness.collect()
    got = {r.file_id: (r.Status, r.Row_Count, r.Expected_Date) for r in rows}
    exp = dt.date(2026, 5, 6)
    assert got[1] == ("fresh", 3, exp)
    assert got[2] == ("stale", 1, exp)
    assert got[3] == ("unknown", 2, exp)
    assert got[4] == ("read_failed", 0, None)
    assert got[5] == ("missing_ticker_column", 0, None)
    assert got[6] == ("fresh", 1, exp)
    assert got[7] == ("read_failed", 0, None)
    order = [r.Status for r in rows]
    rank = ["unknown", "missing_ticker_column", "read_failed", "stale", "anomalous", "fresh"]
    assert order == sorted(order, key=rank.index)
    dates = {r.file_id: r.File_Date for r in rows}
    assert dates[5] == dt.date(2026, 5, 8)


def test_fund_id_rules(spark):
    from fundlens.operators.clean import derive_fund_id
    files = spark.createDataFrame(
        [(1, "x/ABCDEFG.csv"), (2, "x/abc 科技.csv"), (3, "x/abc.CSV")],
        "file_id long, path string")
    got = {r.file_id: r.ETF_Ticker for r in derive_fund_id(files).collect()}
    assert got == {1: "ABCDEF", 2: "abc 科技", 3: "CSV"}


@pytest.mark.parametrize("line,expected", [
    ("As of 06-May-2026", dt.date(2026, 5, 6)),
    ("Holdings as of September 6 2026", dt.date(2026, 9, 6)),
    ("Fund Holdings as of,5/1/26", dt.date(2026, 5, 1)),
    ("Date: 13/05/2026", dt.date(2026, 5, 13)),
    ("X Holdings 12/31/2079", dt.date(2079, 12, 31)),
    ("Maturity date 2030-01-01", None),
    ("As of 2026-02-30", None),
])
def test_as_of_date_shapes(spark, line, expected):
    from fundlens.operators.clean import extract_as_of_date
    lines = spark.createDataFrame([(1, "f.csv", 0, line)],
                                  "file_id long, path string, line_no long, text string")
    files = spark.createDataFrame([(1, "f.csv")], "file_id long, path string")
    got = extract_as_of_date(lines, None, files).collect()[0].File_Date
    assert got == expected


def test_records_do_not_depend_on_chunking(spark, monkeypatch):
    from fundlens.operators import clean
    # Made-up file whose quoted names span lines across small chunk borders.
    body = ('Ticker,Name,Shares\n'
            'A1,"one\nline two\nline three",1\n'
            'A2,plain,2\n'
            'A3,"x ""quoted"" y\nend",3\n'
            'A4,"a,b",4\n' * 3).encode()
    files = spark.createDataFrame(
        [(1, "in/2026-05-07/WXYZ.csv", RUN, dt.datetime(2026, 5, 7, 6), len(body),
          bytearray(body))],
        "file_id long, path string, run_date date, fetched_at timestamp, "
        "length long, content binary")
    wide = sorted(plan_clean(files).lots.collect())
    monkeypatch.setattr(clean, "CHUNK_LINES", 2)
    narrow = sorted(plan_clean(files).lots.collect())
    assert wide == narrow
    names = [r.Holding_Name for r in wide if r.Holding_Ticker == "A3"]
    assert names == ['x "quoted" y\nend'] * 3
    assert len(wide) == 12


def test_raw_folder_source_reads_nested_files(spark, tmp_path):
    from fundlens.sources.raw_files import read_raw_folder
    day = tmp_path / "2026-05-07" / "nested"
    day.mkdir(parents=True)
    (day / "QWER.csv").write_bytes(b"As of 2026-05-06\nTicker,Shares\nZ1,5\n")
    (tmp_path / "2026-05-07" / "download_log.csv").write_bytes(b"a,b\n")
    files = read_raw_folder(spark, str(tmp_path))
    run = plan_clean(files)
    lots = run.lots.collect()
    assert [(r.ETF_Ticker, r.Holding_Ticker, r.Shares, r.Snapshot_Date) for r in lots] == [
        ("QWER", "Z1", 5.0, RUN)]
    assert [r.Status for r in run.freshness.collect()] == ["fresh"]


def test_stream_opens_each_workbook_once(spark, tmp_path, monkeypatch):
    """Lots, freshness rows, headers and dates of a batch share one reading of its files."""
    read, log = raw_files.read_first_sheet, str(tmp_path / "opened")

    def logged(data):
        with open(log, "a") as f:
            f.write("x")
        return read(data)

    monkeypatch.setattr(raw_files, "read_first_sheet", logged)
    rows = [(i, p, RUN, dt.datetime(2026, 5, 7, 6, 0), len(c), bytearray(c)) for i, p, c in FILES]
    files = spark.createDataFrame(rows, "file_id long, path string, run_date date, fetched_at timestamp, length long, content binary")
    files.coalesce(1).write.parquet(f"{tmp_path}/landing/first")
    streams.run_clean_stream(spark, f"{tmp_path}/landing/*", files.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    with open(log) as f:
        assert f.read() == "x"
    monkeypatch.undo()
    assert sorted(streams.cleaned_lots(spark, f"{tmp_path}/out").collect()) == sorted(plan_clean(files).lots.collect())
