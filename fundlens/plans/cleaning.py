"""The cleaning job: raw provider files to cleaned lots and freshness rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators import clean
from fundlens.operators.quality import freshness_report
from fundlens.session import checkpoint_root
from fundlens.sources import raw_files
from fundlens.sources.sinks import export_csv, write_dated

log = logging.getLogger(__name__)

LOT_COLUMNS = ["file_id", "line_no", "Snapshot_Date", "ETF_Ticker", "Holding_Ticker",
               "Holding_Name", "Shares", "Market_Value", "Weight_Percent"]


@dataclass
class CleanRun:
    """Every intermediate table of one cleaning run (all lazy)."""

    files: DataFrame
    lines: DataFrame
    sheets: DataFrame
    headers: DataFrame
    records: DataFrame
    positions: DataFrame
    harmonized: DataFrame
    junk_free: DataFrame
    coerced: DataFrame
    fund_ids: DataFrame
    as_of: DataFrame
    freshness: DataFrame
    lots: DataFrame

    def unpersist(self) -> None:
        """Free the tables that ``plan_clean`` stored."""
        for df in (self.records, self.lines, self.sheets):
            df.unpersist()


def plan_clean(files: DataFrame, persist: bool = False) -> CleanRun:
    """Build the cleaning plan over a fund_files-like table.

    With ``persist`` the decoded line and sheet tables, which feed header
    detection, parsing and the as-of search, are materialized once (memory,
    then disk) before anything reads them, so concurrent broadcast stages do
    not each decode the raw files again; the caller unpersists them.  The header
    lines, one row per file, are found once as well and kept in the checkpoint folder.
    """
    kept = raw_files.file_list(files)
    # Lines are clustered once by file and chunk of lines: record regrouping
    # reuses this partitioning, and a very large file spreads over chunks.
    lines = raw_files.scan_raw_files(files)
    lines = lines.withColumn("chunk", clean.line_chunk(F.col("line_no"))).repartition(
        "file_id", "chunk")
    sheets = raw_files.scan_workbooks(files)
    if persist:
        lines, sheets = lines.persist(), sheets.persist()
        lines.count()
        sheets.count()
    headers = clean.detect_header(clean.header_candidates(lines, sheets))
    if persist:
        checkpoint_root(files.sparkSession)
        headers = headers.checkpoint()
    text_recs = clean.parse_delimited(lines, headers)
    book_recs = clean.workbook_records(sheets, headers)
    records = text_recs.unionByName(book_recs)
    if persist:
        records = records.persist()
        records.count()
    positions = clean.column_positions(records)
    harmonized = clean.harmonize_columns(records)
    junk_free = clean.drop_junk_rows(harmonized)
    coerced = clean.coerce_numerics(junk_free)
    fund_ids = clean.derive_fund_id(files)
    as_of = clean.extract_as_of_date(lines, sheets, files)
    counts = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    fresh = freshness_report(kept, fund_ids, as_of, counts, positions, coerced)
    lots = (coerced.join(kept.select("file_id", F.col("run_date").alias("Snapshot_Date")),
                         "file_id")
            .join(fund_ids.select("file_id", "ETF_Ticker"), "file_id")
            .select(LOT_COLUMNS))
    return CleanRun(files, lines, sheets, headers, records, positions, harmonized,
                    junk_free, coerced, fund_ids, as_of, fresh, lots)


def clean_provider_files(files: DataFrame, lots_path: str | None = None,
                         report_folder: str | None = None,
                         freshness_path: str | None = None) -> DataFrame:
    """Clean every delivered file; optionally store lots and the report.

    Lots are written partitioned by run date, replacing those dates, so a
    rerun on the same input gives the same table.  The freshness report is
    written as one ordered CSV file.  Unreadable files never fail the run:
    they surface as ``read_failed`` rows of the report, which
    ``freshness_path`` stores as a table too.
    """
    if lots_path is None:
        return plan_clean(files).lots
    run = plan_clean(files, persist=True)
    try:
        write_dated(run.lots, lots_path, "Snapshot_Date")
        if freshness_path is not None:
            run.freshness.write.mode("overwrite").parquet(freshness_path)
        if report_folder is not None:
            export_csv(run.freshness, report_folder, "data_freshness_report.csv")
    finally:
        run.unpersist()
    return files.sparkSession.read.parquet(lots_path).select(LOT_COLUMNS)


def _line_outcomes(run: CleanRun) -> DataFrame:
    """What became of every line below a header: its record, and how far that record came.

    ``stage`` is NULL for lines in no record, then 1 for a record, 2 if it is no
    junk row, and 3 if it became a lot.
    """
    _, lines = clean.with_file_headers(run.lines, run.headers)
    lines = lines.filter(F.col("text").rlike(r"(?U)\S")).select("file_id", "line_no", "rec", "text")
    rows = clean.workbook_records(run.sheets, run.headers).select(
        "file_id", "line_no", F.col("line_no").alias("rec"), F.array_join("cells", "\t", "").alias("text"))
    stages = [df.select("file_id", F.col("line_no").alias("rec"), F.lit(i).alias("stage"))
              for i, df in enumerate((run.records, run.junk_free, run.coerced), start=1)]
    reached = stages[0].union(stages[1]).union(stages[2]).groupBy("file_id", "rec").agg(F.max("stage").alias("stage"))
    return lines.union(rows).join(reached, ["file_id", "rec"], "left")


def cleaning_losses(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Per kept file: how many lines became records and lots, and how many were lost on the way.

    Every lost line or record is written to ``quarantine_path`` with its file,
    line number and reason.  Files with joined or dropped lines, which may hide
    holdings, are logged as warnings.  The files that lost most come first.
    """
    checkpoint_root(files.sparkSession)
    run = plan_clean(files, persist=True)
    try:
        lines = _line_outcomes(run).checkpoint()
        fresh = run.freshness.select("file_id", "ETF_Ticker", "Status").checkpoint()
    finally:
        run.unpersist()
    first, stage = F.col("line_no") == F.col("rec"), F.col("stage")
    reason = (F.when(stage.isNull(), "in no record").when(first & (stage == 1), "junk record")
              .when(first & (stage == 2), "no valid shares"))
    (lines.withColumn("reason", reason).filter("reason is not null").join(files.select("file_id", "path"), "file_id")
     .select("file_id", "path", "line_no", "reason", "text").write.mode("overwrite").parquet(quarantine_path))
    counts = lines.groupBy("file_id").agg(
        F.count("*").alias("Body_Lines"), F.count_if(first & stage.isNotNull()).alias("Records"),
        F.count_if(~first & stage.isNotNull()).alias("Joined_Lines"), F.count_if(stage.isNull()).alias("Dropped_Lines"),
        F.count_if(first & (stage == 1)).alias("Junk_Records"), F.count_if(first & (stage == 2)).alias("No_Share_Records"),
        F.count_if(first & (stage == 3)).alias("Lots"))
    lost = F.col("Joined_Lines") + F.col("Dropped_Lines")
    report = fresh.join(counts, "file_id", "left").fillna(0).checkpoint()
    for file in report.filter(lost > 0).toLocalIterator():
        log.warning("file %s of %s: %s lines joined, %s dropped", file.file_id, file.ETF_Ticker, file.Joined_Lines, file.Dropped_Lines)
    return report.orderBy(lost.desc(), "file_id")


def as_holding_lots(cleaned: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned lots in the layout of the holdings table.

    A load is the file that counts for a fund and run date: of those with rows,
    the one fetched last, then the one with the greatest path and id.
    """
    funds = cleaned.select("file_id", "ETF_Ticker", "Snapshot_Date").distinct()
    known = files.select("file_id", F.col("path").alias("source_path"), F.col("fetched_at").alias("loaded_at")).join(funds, "file_id")
    file = F.struct("loaded_at", "source_path", "file_id")
    loads = known.groupBy("ETF_Ticker", "Snapshot_Date").agg(F.max(file).alias("file")).select("file.*")
    return cleaned.join(loads, "file_id").drop("file_id")


def as_fund_reports(freshness: DataFrame, files: DataFrame) -> DataFrame:
    """Freshness rows in the layout of the stored reports of past runs."""
    return (freshness.join(files.select("file_id", F.col("run_date").alias("Report_Date"), F.col("fetched_at").alias("loaded_at")), "file_id")
            .drop("file_id"))
