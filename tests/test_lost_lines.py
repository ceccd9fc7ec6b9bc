"""Lines lost in cleaning, and files with a quote that is never closed.  All files are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators import clean
from fundlens.plans.cleaning import cleaning_losses, plan_clean
from tests.test_restartable import FILE_SCHEMA

STRAY = ["AAA,Alpha,1", 'BBB,"Beta, 2', "CCC,Gamma,3", "", "DDD,Delta,4", "EEE,Eps,5", 'FFF,6" pipe,6']


def delivered(spark, **bodies):
    rows = []
    for i, (fund, lines) in enumerate(bodies.items(), start=1):
        data = "\n".join(["Ticker,Name,Shares", *lines]).encode()
        rows.append((i, f"in/{fund}.csv", dt.date(2026, 5, 7), dt.datetime(2026, 5, 7, 1), len(data), bytearray(data)))
    return spark.createDataFrame(rows, FILE_SCHEMA)


@pytest.mark.parametrize("chunk", [1, 2, 3, 10_000])
def test_an_unclosed_quote_costs_no_row(spark, monkeypatch, chunk):
    monkeypatch.setattr(clean, "CHUNK_LINES", chunk)
    before = ['X,"two', 'lines",1', 'Y,"a ""b"" c",2']
    found = plan_clean(delivered(spark, STRA=before + STRAY, GOOD=before)).coerced.select("file_id", "Holding_Ticker", "Shares").collect()
    good = {("X", 1.0), ("Y", 2.0)}
    assert {(r.Holding_Ticker, r.Shares) for r in found if r.file_id == 2} == good
    assert {(r.Holding_Ticker, r.Shares) for r in found if r.file_id == 1} == good | {
        ("AAA", 1.0), ("BBB", 2.0), ("CCC", 3.0), ("DDD", 4.0), ("EEE", 5.0), ("FFF", 6.0)}


def test_every_line_is_accounted_for(spark, tmp_path):
    files = delivered(spark, LOSS=['X,"two', 'lines",1', "TOO,MANY,1,2", "Total,,9", "ZZZ,none,0", "", "OK,fine,3"], NONE=[], GOOD=["A,a,1"])
    report = cleaning_losses(files, str(tmp_path / "q")).collect()
    assert [tuple(r) for r in report][0] == (1, "LOSS", "unknown", 6, 4, 1, 1, 1, 1, 2)
    assert {tuple(r)[1:2] + tuple(r)[3:] for r in report[1:]} == {("NONE", 0, 0, 0, 0, 0, 0, 0), ("GOOD", 1, 1, 0, 0, 0, 0, 1)}
    lost = spark.read.parquet(str(tmp_path / "q")).orderBy("line_no").collect()
    assert [(r.line_no, r.reason, r.text) for r in lost] == [
        (3, "in no record", "TOO,MANY,1,2"), (4, "junk record", "Total,,9"), (5, "no valid shares", "ZZZ,none,0")]
