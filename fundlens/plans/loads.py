"""The daily load: delivered files join the stored tables, then the new days are reported.

The stored tables are never rewritten.  What deliveries add lies beside them
under a store folder, one sub-folder per attempt, and counts once the attempt's
commit marker is written.  A stopped run leaves a folder that readers ignore, and
a repeated run finds its loads stored and adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import changes, prices, snapshot
from fundlens.plans import cleaning, jobs
from fundlens.plans.incremental import _read_or_empty
from fundlens.session import scratch_path
from fundlens.sources.sinks import export_csv

LOAD_KEY = ["ETF_Ticker", "Snapshot_Date", "source_path", "loaded_at"]


@dataclass
class Loaded:
    """The enlarged tables and the run dates that the delivered files carry."""

    lots: DataFrame
    reports: DataFrame
    dates: list[dt.date]


def with_added(stored: DataFrame, store: str, name: str) -> DataFrame:
    """A stored table with the rows that committed attempts added to it."""
    spark = stored.sparkSession
    done = [r[0] for r in _read_or_empty(spark, f"{store}/commits", "attempt string").collect()]
    for attempt in done:
        rows = spark.read.schema(stored.schema).parquet(f"{store}/{name}/{attempt}")
        stored = stored.unionByName(rows.select(stored.columns))
    return stored


def add_deliveries(files: DataFrame, lots: DataFrame, reports: DataFrame, store: str) -> Loaded:
    """Clean the delivered files and add their loads and freshness rows under ``store``.

    Of a fund's files for one run date the last one with rows counts.  Dates are
    the files' own run dates, however late they were fetched.
    """
    spark = files.sparkSession
    work = scratch_path(spark, "deliveries")
    cleaned = cleaning.clean_provider_files(files, f"{work}/lots", freshness_path=f"{work}/freshness")
    new = cleaning.as_holding_lots(cleaned, files).select(lots.columns)
    fresh = cleaning.as_fund_reports(spark.read.parquet(f"{work}/freshness"), files).select(reports.columns)
    loads = new.select(LOAD_KEY).distinct().checkpoint()
    dates = sorted(r[0] for r in loads.select("Snapshot_Date").distinct().collect())
    report_dates = [r[0] for r in fresh.select("Report_Date").distinct().collect()]

    all_lots, all_reports = with_added(lots, store, "lots"), with_added(reports, store, "reports")
    known = all_lots.filter(F.col("Snapshot_Date").isin(dates)).select(LOAD_KEY).distinct()
    missing = loads.join(known, LOAD_KEY, "left_anti")
    unseen = fresh.exceptAll(all_reports.filter(F.col("Report_Date").isin(report_dates))).checkpoint()
    if not (missing.isEmpty() and unseen.isEmpty()):
        attempt = "a" + uuid.uuid4().hex
        (new.join(missing, LOAD_KEY, "left_semi").hint("rebalance", "Snapshot_Date")
         .write.partitionBy("Snapshot_Date").parquet(f"{store}/lots/{attempt}"))
        unseen.write.parquet(f"{store}/reports/{attempt}")
        spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{store}/commits")
        all_lots, all_reports = with_added(lots, store, "lots"), with_added(reports, store, "reports")
    return Loaded(all_lots, all_reports, dates)


def load_new_files(files: DataFrame, lots: DataFrame, reports: DataFrame, store: str) -> DataFrame:
    """Add the delivered files to the stored tables and build their run dates' snapshots."""
    loaded = add_deliveries(files, lots, reports, store)
    return jobs.build_daily_snapshot(loaded.lots, loaded.reports, store, dates=loaded.dates)["snapshot"]


def report_new_days(lots: DataFrame, responses: DataFrame, dates: list[dt.date], history_path: str,
                    report_folder: str) -> DataFrame:
    """What each fund changed on every given run date; the stored history gets their totals.

    ``lots`` is the holdings table with the new loads in it.  One report per run
    date is written, largest absolute value change first.
    """
    known = sorted(r[0] for r in lots.select("Snapshot_Date").distinct().collect())
    earlier = dict(zip(known[1:], known))
    needed = sorted({*dates, *(earlier[d] for d in dates if d in earlier)})
    priced = jobs.stored_rows(prices.enrich_prices(snapshot.snapshot(lots, needed), prices.load_prices(responses)))
    today = priced.filter(F.col("Snapshot_Date").isin(dates))
    delta = changes.position_changes_all_days(priced, lots).filter(F.col("Snapshot_Date").isin(dates))
    report = jobs.stored_rows(changes.value_changes(delta, today, ["Snapshot_Date"]).select(
        "Snapshot_Date", "Prev_Date", *changes.KEY, "Shares_Today", "Shares_Prev", "Delta_Shares", "Price",
        "Market_Value_Delta"))
    for d in dates:
        rows = report.filter(F.col("Snapshot_Date") == snapshot.lit_date(d)).orderBy(*changes.largest_first())
        export_csv(rows, report_folder, f"holdings_delta_report_{d:%Y%m%d}.csv")
    jobs.upsert_stored_history(lots.sparkSession, history_path, prices.daily_security_totals(today),
                               scratch_path(lots.sparkSession, "history-stage"), touched=dates)
    return report
