"""Freshness of delivered files and of stored report history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import business_day_lag, previous_weekday

# Report order of the statuses.
STATUS_ORDER = ["unknown", "missing_ticker_column", "read_failed", "stale",
                "anomalous", "fresh"]
FAILED = ["read_failed", "missing_ticker_column"]


def status_rank(c: str = "Status"):
    out = None
    for i, s in enumerate(STATUS_ORDER):
        out = F.when(F.col(c) == s, i) if out is None else out.when(F.col(c) == s, i)
    return out.otherwise(len(STATUS_ORDER))


def freshness_report(file_list: DataFrame, fund_ids: DataFrame, as_of: DataFrame,
                     record_counts: DataFrame, positions: DataFrame,
                     cleaned: DataFrame) -> DataFrame:
    """One status and cleaned-row count per kept file.

    Inputs are small per-file tables (one row per file), so the joins here
    never touch the lots themselves except through one grouped count.
    """
    rows = cleaned.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    f = (file_list.select("file_id", "run_date")
         .join(fund_ids.select("file_id", "ETF_Ticker"), "file_id")
         .join(as_of.select("file_id", "File_Date"), "file_id", "left")
         .join(record_counts, "file_id", "left")
         .join(positions.select("file_id", "pos_Holding_Ticker"), "file_id", "left")
         .join(rows, "file_id", "left"))
    expected = previous_weekday("run_date")
    failed_read = F.coalesce(F.col("records"), F.lit(0)) == 0
    no_ticker = F.col("pos_Holding_Ticker").isNull()
    fd = F.col("File_Date")
    status = (F.when(failed_read, "read_failed")
              .when(no_ticker, "missing_ticker_column")
              .when(fd.isNull(), "unknown")
              .when(fd == expected, "fresh")
              .when(fd < expected, "stale")
              .otherwise("anomalous"))
    f = f.withColumn("Status", status)
    failed = F.col("Status").isin(FAILED)
    f = f.select(
        "file_id", "ETF_Ticker", "File_Date",
        F.when(failed, F.lit(None).cast("date")).otherwise(expected).alias("Expected_Date"),
        "Status",
        F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("rows"), F.lit(0)))
        .cast("long").alias("Row_Count"))
    return f.orderBy(status_rank(), "ETF_Ticker", "file_id")


def latest_report_rows(reports: DataFrame) -> DataFrame:
    """Per fund and report date, the row with the latest load time.

    Ties go to the larger row count, then the greater status.
    """
    order = F.struct("loaded_at", "Row_Count", "Status")
    agg = (reports.groupBy("ETF_Ticker", "Report_Date")
           .agg(F.max_by(F.struct("Status", "Row_Count", "File_Date"), order).alias("r")))
    return agg.select("ETF_Ticker", "Report_Date", F.col("r.Status").alias("Status"),
                      F.col("r.Row_Count").alias("Row_Count"),
                      F.col("r.File_Date").alias("File_Date"))


def freshness_trend(reports: DataFrame) -> DataFrame:
    """Per fund: how often its files were fresh, stale, anomalous, undated
    or failed across all stored runs."""
    latest = latest_report_rows(reports)
    s = F.col("Status")
    return latest.groupBy("ETF_Ticker").agg(
        F.count(F.lit(1)).alias("Runs"),
        F.count_if(s == "fresh").alias("Fresh"),
        F.count_if(s == "stale").alias("Stale"),
        F.count_if(s == "anomalous").alias("Anomalous"),
        F.count_if(s == "unknown").alias("Unknown"),
        F.count_if(s.isin(FAILED)).alias("Failed"),
        F.max("Report_Date").alias("Last_Report_Date"),
        F.max_by("Status", "Report_Date").alias("Last_Status"))


def report_lag(reports: DataFrame) -> DataFrame:
    """Weekdays from each report's file date to its run date (999 if unknown)."""
    return reports.select("Report_Date", "ETF_Ticker", "File_Date", "loaded_at",
                          business_day_lag("File_Date", "Report_Date").alias("Days_Lag"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

FRESHNESS_TREND_SQL = """
WITH latest AS (
  SELECT ETF_Ticker, Report_Date,
         arg_max(Status, (loaded_at, Row_Count, Status)) AS Status
  FROM fund_reports GROUP BY ALL
)
SELECT ETF_Ticker, count(*)::BIGINT AS Runs,
       count_if(Status = 'fresh')::BIGINT AS Fresh,
       count_if(Status = 'stale')::BIGINT AS Stale,
       count_if(Status = 'anomalous')::BIGINT AS Anomalous,
       count_if(Status = 'unknown')::BIGINT AS Unknown,
       count_if(Status IN ('read_failed', 'missing_ticker_column'))::BIGINT AS Failed,
       max(Report_Date) AS Last_Report_Date,
       arg_max(Status, Report_Date) AS Last_Status
FROM latest GROUP BY ALL"""

REPORT_LAG_SQL = """
SELECT Report_Date, ETF_Ticker, File_Date, loaded_at,
       CASE WHEN File_Date IS NULL THEN 999 ELSE CAST(
         (SELECT count(*) FROM range(least(File_Date, Report_Date), greatest(File_Date, Report_Date),
                                     INTERVAL 1 DAY) t(d)
          WHERE isodow(d) <= 5) * CASE WHEN File_Date > Report_Date THEN -1 ELSE 1 END
       AS INTEGER) END AS Days_Lag
FROM fund_reports"""
