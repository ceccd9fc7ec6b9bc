"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that write
outputs put them in a fresh folder under the session's shared checkpoint
directory and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import (audits, changes, clean, prices, quality,
                                snapshot, tracking)
from fundlens.plans import cleaning, loads
from fundlens.session import scratch_path
from fundlens.sources import raw_files
from fundlens.sources.sinks import export_csv, read_lines, write_snapshot
from fundlens.sources.tables import read_table

# The stored manifest and attempt log belong to the download run of this day.
MANIFEST_RUN_DATE = dt.date(2026, 5, 7)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _lots(spark, root):
    return _t(spark, root, "holding_lots")


def _bars(spark, root):
    return prices.load_prices(_t(spark, root, "price_responses"))


def _snap(spark, root, dates=None, measures=None):
    return snapshot.snapshot(_lots(spark, root), dates, measures=measures)


def _priced(spark, root, dates=None):
    return prices.enrich_prices(_snap(spark, root, dates), _bars(spark, root))


def _newest(spark, root):
    return _lots(spark, root).agg(F.max("Snapshot_Date")).first()[0]


# ---------------------------------------------------------------- cleaning

def _clean(spark, root) -> cleaning.CleanRun:
    return cleaning.plan_clean(_t(spark, root, "fund_files"))


def clean_provider_files(spark, root):
    """Cleaned lots of every delivered file, written by run date."""
    out = scratch_path(spark, "clean")
    return cleaning.clean_provider_files(_t(spark, root, "fund_files"),
                                         f"{out}/lots", f"{out}/reports")


def cleaning_losses(spark, root):
    """Lines and records that each delivered file lost in cleaning, also stored line by line."""
    return cleaning.cleaning_losses(_t(spark, root, "fund_files"), scratch_path(spark, "quarantine"))


def scan_raw_files(spark, root):
    """Numbered text lines of every kept .csv/.bin delivery."""
    return raw_files.scan_raw_files(_t(spark, root, "fund_files"))


def scan_workbooks(spark, root):
    """Numbered rows of cell texts from the first sheet of every .xlsx delivery."""
    return raw_files.scan_workbooks(_t(spark, root, "fund_files"))


def detect_header(spark, root):
    """Each delivered file's header line, chosen by keyword score."""
    return _clean(spark, root).headers


def parse_delimited(spark, root):
    """Records below each text file's header, split by its own delimiter."""
    run = _clean(spark, root)
    return clean.parse_delimited(run.lines, run.headers)


def derive_fund_id(spark, root):
    """Fund id of each delivered file, taken from its file name."""
    return clean.derive_fund_id(_t(spark, root, "fund_files"))


def extract_as_of_date(spark, root):
    """The first usable 'as of' date printed in each delivered file."""
    return _clean(spark, root).as_of


def harmonize_columns(spark, root):
    """Provider columns mapped to the five canonical holdings columns (raw texts)."""
    return _clean(spark, root).harmonized.select(clean.CLEAN_COLUMNS)


def drop_junk_rows(spark, root):
    """Harmonized rows without totals, cash, footer or ticker-less lines."""
    return _clean(spark, root).junk_free.select(clean.CLEAN_COLUMNS)


def coerce_numerics(spark, root):
    """Measures read as numbers; non-positive share counts dropped."""
    return _clean(spark, root).coerced.select(clean.CLEAN_COLUMNS)


# --------------------------------------------------------------- snapshots


def merge_holdings(spark, root):
    """Per run date, every fund's latest good load (carried forward when missing)."""
    return snapshot.merge_holdings(_lots(spark, root))


def attach_as_of_date(spark, root):
    """Per run date and fund in the snapshot, the as-of date its report gave."""
    return snapshot.fund_as_of(_snap(spark, root), _t(spark, root, "fund_reports"))


def normalize_positions(spark, root):
    """Lots with trimmed, upper-cased tickers and finite positive shares."""
    return snapshot.normalize_positions(_lots(spark, root))


def contribution_ratio(spark, root):
    """Each lot's share of all tracked funds' holdings of its security."""
    return snapshot.contribution_ratio(_snap(spark, root)).select(
        "Snapshot_Date", "ETF_Ticker", "Holding_Ticker", "source_path", "line_no", "Shares",
        "Total_Market_Shares", "Contribution_Ratio")


def business_day_lag(spark, root):
    """Weekdays from each report's file date to its run date."""
    return quality.report_lag(_t(spark, root, "fund_reports"))


def flag_data_risk(spark, root):
    """Per run date: lots, lots that are both material and stale, and their funds."""
    snap = snapshot.daily_snapshot(_lots(spark, root), _t(spark, root, "fund_reports"))
    return snapshot.risk_summary(snap)


def check_ratio_sums(spark, root):
    """Securities whose contribution ratios do not sum to one (empty when sound)."""
    return snapshot.check_ratio_sums(snapshot.contribution_ratio(_snap(spark, root)))


def latest_snapshots(spark, root):
    """The two newest run dates of the holdings table."""
    snapshot.require_two_dates(_lots(spark, root))
    return snapshot.latest_dates(_lots(spark, root))


def fund_coverage_gaps(spark, root):
    """Run dates on which a fund had no load and carried its holdings forward."""
    return snapshot.coverage_gaps(_lots(spark, root))


def ownership_concentration(spark, root):
    """Per run date and security: holders, total shares and the top fund."""
    return snapshot.ownership_concentration(_snap(spark, root))


def approx_holder_counts(spark, root):
    """Approximate distinct holders per run date and security."""
    return snapshot.approx_holder_counts(_snap(spark, root))


def stale_fund_exposure(spark, root):
    """Share of each security's tracked holdings held by funds with stale files."""
    snap = snapshot.daily_snapshot(_lots(spark, root), _t(spark, root, "fund_reports"))
    return snapshot.stale_exposure(snap)


def freshness_trend(spark, root):
    """Per fund, how often its files were fresh, stale, anomalous, undated or failed."""
    return quality.freshness_trend(_t(spark, root, "fund_reports"))


# ------------------------------------------------------------------ prices


def load_prices(spark, root):
    """Daily bars flattened from stored market-data responses."""
    return _bars(spark, root)


def resolve_price_date(spark, root):
    """Per run date, the market date whose bars are used."""
    dates = _lots(spark, root).select("Snapshot_Date").distinct()
    return prices.resolve_price_date(dates, _bars(spark, root))


def enrich_prices(spark, root):
    """Snapshot lots with the run's bar and their revalued market value."""
    return _priced(spark, root).select(prices.ENRICHED_COLUMNS)


def implied_price(spark, root):
    """Price per share implied by the provider's market value of each lot."""
    return snapshot.implied_price(_snap(spark, root)).select(
        "Snapshot_Date", "ETF_Ticker", "Holding_Ticker", "source_path", "line_no", "Shares",
        "Market_Value", "Implied_Price")


def daily_security_totals(spark, root):
    """Per run date and security: summed shares and the day's bar."""
    return prices.daily_security_totals(_priced(spark, root))


# ----------------------------------------------------------------- history

def _history(spark, root):
    return _t(spark, root, "security_history")


# ----------------------------------------------------------------- changes

def _two_dates(spark, root):
    return snapshot.require_two_dates(_lots(spark, root))


def position_delta(spark, root):
    """Per fund and security, the share change between the last two run dates."""
    d, p = _two_dates(spark, root)
    today, prev = snapshot.snapshots_of(_lots(spark, root), d, p)
    return changes.position_delta(today, prev)


def value_delta(spark, root):
    """Position changes valued at today's price, largest absolute value first."""
    d, p = _two_dates(spark, root)
    today, prev = snapshot.snapshots_of(_lots(spark, root), d, p)
    delta = changes.position_delta(today, prev)
    return changes.value_delta(delta, prices.enrich_prices(today, _bars(spark, root)))


def position_value_attribution(spark, root):
    """Each position's value change between the last two run dates, split
    into the part from share changes and the part from price changes."""
    d, p = _two_dates(spark, root)
    today, prev = snapshot.snapshots_of(_lots(spark, root), d, p)
    return changes.value_attribution(today, prev, _bars(spark, root), d, p)


def export_report(spark, root):
    """Lines of the exported holdings delta CSV, read back in file order."""
    out = scratch_path(spark, "export-report")
    path = export_csv(value_delta(spark, root), out, "holdings_delta_report.csv")
    return read_lines(spark, path)


def position_changes_all_days(spark, root):
    """Position changes for every pair of consecutive run dates."""
    return changes.position_changes_all_days(_snap(spark, root), _lots(spark, root))


def price_volume_signals(spark, root):
    """Lot pairs held on both dates, labelled by share and implied-price change."""
    d, p = _two_dates(spark, root)
    today, prev = snapshot.snapshots_of(_lots(spark, root), d, p)
    return changes.price_volume_signals(prev, today)


def security_flows(spark, root):
    """Net share flow per security across the funds whose positions changed."""
    return changes.security_flows(price_volume_signals(spark, root))


def signals_all_days(spark, root):
    """Price/volume signals for every pair of consecutive run dates."""
    return changes.signals_all_days(_snap(spark, root, measures=["Shares", "Market_Value"]), _lots(spark, root))


def security_flows_all_days(spark, root):
    """Net share flow per security for every pair of consecutive run dates."""
    return changes.security_flows(changes.signals_all_days(_snap(spark, root, measures=["Shares", "Market_Value"]), _lots(spark, root)), by_date=True)


# ---------------------------------------------------- holdings over time

def holding_periods(spark, root):
    """When each fund entered and left each security."""
    return tracking.holding_periods(_lots(spark, root))


def active_trades(spark, root):
    """Position changes split into investors' money and the fund's own trades."""
    return tracking.active_trades(_snap(spark, root), _lots(spark, root))


def accumulation_streaks(spark, root):
    """Securities that the funds together kept buying or selling, with the price move."""
    return tracking.accumulation_streaks(_snap(spark, root), _lots(spark, root), _bars(spark, root))


def fund_overlap(spark, root):
    """How much any two funds hold the same securities on the newest run date."""
    return tracking.fund_overlap(_snap(spark, root, [_newest(spark, root)]))


def signal_backtest(spark, root):
    """Average return 1, 5 and 20 run dates after each price/volume signal."""
    snap = _snap(spark, root)
    lots = _lots(spark, root)
    return audits.signal_backtest(changes.signals_all_days(snap, lots), snap, lots, _bars(spark, root))


# ------------------------------------------------------------------ audits

def audit_loads(spark, root):
    """Every stored load against its report and the fund's previous load."""
    return audits.audit_loads(_lots(spark, root), _t(spark, root, "fund_reports"))


def price_cross_check(spark, root):
    """Market prices against those that the funds' own values imply."""
    return audits.price_cross_check(_priced(spark, root))


def security_master(spark, root):
    """One row and one agreed name per security."""
    return audits.security_master(_lots(spark, root))


# ------------------------------------------------------------- daily load

def load_new_files(spark, root):
    """Add the delivered files to the stored tables and build their run dates' snapshots."""
    return loads.load_new_files(_t(spark, root, "fund_files"), _lots(spark, root), _t(spark, root, "fund_reports"),
                                scratch_path(spark, "load"))


# ------------------------------------------------------------------ market


# ----------------------------------------------------------------- reports


# -------------------------------------------------------------- downloader
