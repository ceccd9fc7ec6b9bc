"""Field splitting, link extraction and report files, one case per rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.functions.expressions import exact_sum
from fundlens.operators import clean, prices, snapshot
from fundlens.plans import queries
from fundlens.sources.sinks import export_csv, read_lines, write_dated


def parsed(spark, *lines, chunk=None, monkeypatch=None):
    rows = spark.createDataFrame([(1, "f.csv", i, t) for i, t in enumerate(lines)], "file_id long, path string, line_no long, text string")
    headers = spark.createDataFrame([(1, 0)], "file_id long, header_line_no long")
    return [(r.line_no, r.header, r.cells) for r in clean.parse_delimited(rows, headers).orderBy("line_no").collect()]


HEADER = ["Ticker", "Name", "Shares"]


@pytest.mark.parametrize("lines, want", [
    ((",Ticker,Name", "1,A,One", ",B,Two"), [(1, ["1", "A", "One"]), (2, [None, "B", "Two"])]),
    (("Ticker,Name,Shares", 'A,6" Pipe Co,5', "B,Two,6"), [(1, ["A", '6" Pipe Co', "5"]), (2, ["B", "Two", "6"])]),
    (("Ticker,Name,Shares", 'A,"One, ""1""",5', "B"), [(1, ["A", 'One, "1"', "5"]), (2, ["B", None, None])]),
    (("Ticker;Name;Shares", 'A;"two', 'lines; ""x""', 'here";5', "B;b;6"), [(1, ["A", 'two\nlines; "x"\nhere', "5"]), (4, ["B", "b", "6"])]),
    (("Ticker\tName\tShares", '"A"\t\t7', " ", "a\tb\tc\td"), [(1, ["A", None, "7"])]),
    (("Ticker|Name|Shares", 'A|"x"y|7'), [(1, ["A", "xy", "7"])]),
])
@pytest.mark.parametrize("chunk", [10_000, 1, 2])
def test_fields(spark, monkeypatch, lines, want, chunk):
    monkeypatch.setattr(clean, "CHUNK_LINES", chunk)
    found = parsed(spark, *lines)
    assert [(n, cells) for n, _, cells in found] == want
    assert all(len(header) == 3 for _, header, _ in found)


def test_very_long_quoted_field(spark):
    text = 'x,""y"" ' * 130_000
    assert parsed(spark, "Ticker,Name,Shares", f'A,"{text}",5')[0][2] == ["A", text.replace('""', '"'), "5"]


def test_body_with_text_after_the_json_is_no_price(spark):
    good = '{"results":[{"T":"A","c":1.5}]}'
    rows = [(i, dt.date(2026, 3, 2), None, 200, b) for i, b in enumerate([good, good + "<html>", good + good, f" {good} ", "[]", "x", None])]
    found = prices.load_prices(spark.createDataFrame(rows, "response_id long, Price_Date date, requested_at timestamp, status int, body string"))
    assert sorted(r.response_id for r in found.collect()) == [0, 3]


def test_sums_keep_tiny_and_huge_values(spark):
    rows = [("tiny", 1e-12), ("huge", 1e29), ("huge", 1e29), ("plain", 0.1), ("plain", 0.2), ("plain", -0.3), ("none", None)]
    found = {r.k: r.s for r in spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_sum("x").alias("s")).collect()}
    assert found == {"tiny": 1e-12, "huge": 2e29, "plain": 0.0, "none": None}


def test_snapshot_of_a_day_without_loads(spark, root):
    lots = spark.read.parquet(f"{root}/holding_lots.parquet").filter("Snapshot_Date <= '2026-04-30'")
    friday, sunday = dt.date(2026, 4, 24), dt.date(2026, 4, 26)
    on, after = snapshot.snapshots_of(lots, friday, sunday)
    assert on.count() == after.count() > 0
    assert on.drop("Snapshot_Date").exceptAll(after.drop("Snapshot_Date")).count() == 0


def test_comparison_needs_two_dates(spark, root, tmp_path):
    lots = spark.read.parquet(f"{root}/holding_lots.parquet")
    lots.filter("Snapshot_Date = '2026-04-30'").write.parquet(f"{tmp_path}/holding_lots.parquet")
    with pytest.raises(ValueError):
        queries.latest_snapshots(spark, str(tmp_path))


def test_report_is_replaced_in_order_and_unquoted(spark, tmp_path):
    for count in (50, 3000):
        rows = spark.range(count).select("id", F.lit("").alias("empty"), F.when(F.col("id") == 1, 'a,"b').alias("text")).repartition(7)
        path = export_csv(rows.orderBy("id"), str(tmp_path), "report.csv")
    lines = [r.text for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert lines[:4] == ["id,empty,text", "0,,", '1,,"a,""b"', "2,,"] and len(lines) == 3001
    assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(3000))


def test_large_date_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        for _ in range(2):
            write_dated(spark.range(200_000).select("id", F.rand(1).alias("x"), F.lit("2026-05-04").cast("date").alias("day")), str(tmp_path), "day")
    finally:
        spark.conf.set(size, before)
    assert len(list(tmp_path.glob("day=2026-05-04/*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path)).count() == 200_000


def test_lines_are_numbered_over_all_splits(spark, tmp_path):
    want = [f"{i},{'x' * (i % 37)}" if i % 11 else "" for i in range(2000)]
    (tmp_path / "report.csv").write_text("\n".join(want) + "\n")
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_lines(spark, str(tmp_path / "report.csv")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert [r.text for r in sorted(found, key=lambda r: r.line_no)] == want
    assert sorted(r.line_no for r in found) == list(range(2000))
    assert len({r.task for r in found}) > 1
