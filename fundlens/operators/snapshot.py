"""Dated holdings snapshots built from the append-only lot table.

``snapshot(D)`` is, for every fund, the lots of its newest load dated on or
before run date D, and within that date its latest load (a rerun replaces
the earlier load).  A fund that delivered nothing on D therefore carries its
previous holdings forward instead of appearing to sell everything.

Design for scale:

* The run-date calendar (distinct ``Snapshot_Date``) is bounded by the number
  of calendar days of history, so it is the only thing ever broadcast by
  hint.  Everything else is left to Catalyst and AQE.
* The "which load serves fund F on date D" question is answered on the small
  per-(fund, load date) table, never on the lots: each load covers the run
  dates up to the fund's next load, found with ``lead`` and expanded with
  ``sequence`` over date indexes (an equi-join, no range or cross join).
* Lots are de-duplicated on their identity columns with a partial-plus-final
  aggregate before the single join that fans them out to run dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import (business_day_lag, exact_sum,
                                            is_finite_positive,
                                            normalize_ticker)

LOT_COLUMNS = ["ETF_Ticker", "Holding_Ticker", "Holding_Name", "Shares",
               "Market_Value", "Weight_Percent", "source_path", "line_no",
               "loaded_at"]
# What tells lots apart; the other lot columns are measures.
LOT_NAMES = ["ETF_Ticker", "Holding_Ticker", "source_path", "line_no", "loaded_at"]

DateList = Sequence[dt.date] | None


def as_dates(dates) -> list[dt.date] | None:
    if dates is None:
        return None
    if isinstance(dates, (dt.date, str)):
        dates = [dates]
    out = []
    for d in dates:
        out.append(dt.date.fromisoformat(d) if isinstance(d, str) else d)
    return out


def date_index(df: DataFrame, date_col: str = "Snapshot_Date") -> DataFrame:
    """Distinct run dates with a dense 0-based index and the date count.

    The calendar has one row per run date, so the global window below runs
    on a table bounded by the days of history, not by the data volume; both
    columns come from one window operator.
    """
    dates = df.select(F.col(date_col).alias("Run_Date")).distinct()
    w = Window.orderBy("Run_Date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return dates.select(
        "Run_Date",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n_dates"))


def load_spans(lots: DataFrame, days: DateList = None) -> DataFrame:
    """The run dates that each fund's load serves, as a range of date indexes.

    Columns: ETF_Ticker, Source_Date, loaded_at (latest of that date), idx
    (index of Source_Date) and last_idx (the date before the fund's next load,
    or the newest date).  ``days`` adds dates to the calendar of run dates.
    """
    loads, cal = _loads_and_calendar(lots, days)
    loads = loads.join(cal, loads.Snapshot_Date == cal.Run_Date)
    w = Window.partitionBy("ETF_Ticker").orderBy("idx")
    return loads.select(
        "ETF_Ticker", F.col("Snapshot_Date").alias("Source_Date"), "loaded_at", "idx",
        (F.coalesce(F.lead("idx").over(w), F.col("n_dates")) - 1).alias("last_idx"))


def _loads_and_calendar(lots: DataFrame, days: DateList) -> tuple[DataFrame, DataFrame]:
    loads = (lots.groupBy("ETF_Ticker", "Snapshot_Date")
             .agg(F.max("loaded_at").alias("loaded_at")))
    dates = loads.select("Snapshot_Date")
    if days:
        dates = dates.union(lots.sparkSession.createDataFrame([(d,) for d in days], "Snapshot_Date date"))
    return loads, F.broadcast(date_index(dates))


def fund_sources(lots: DataFrame, dates: DateList = None) -> DataFrame:
    """For every run date D and fund: the load (Source_Date, loaded_at) it uses.

    Columns: Snapshot_Date (D), ETF_Ticker, Source_Date, loaded_at, idx
    (index of D) and src_idx (index of Source_Date).  A given date need not be a
    run date; it gets the newest load on or before it.
    """
    wanted = as_dates(dates)
    spans = load_spans(lots, wanted).select(
        "ETF_Ticker", "Source_Date", "loaded_at", F.col("idx").alias("src_idx"),
        F.explode(F.sequence(F.col("idx"), F.col("last_idx"))).alias("idx"))
    _, cal = _loads_and_calendar(lots, wanted)
    out = spans.join(cal.select(F.col("Run_Date").alias("Snapshot_Date"), "idx"), "idx")
    if wanted is not None:
        out = out.filter(F.col("Snapshot_Date").isin(wanted))
    return out


def fund_sources_that_evening(lots: DataFrame) -> DataFrame:
    """For every run date D and fund: the load it used at the end (UTC) of D.

    The same as ``fund_sources`` but for loads that arrived later, which are left
    out.  Needs and returns only the columns that name a load, so ``lots`` may be
    a table of loads.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    loads = (lots.groupBy("ETF_Ticker", F.greatest("Snapshot_Date", arrived).alias("known"))
             .agg(F.max(F.struct("Snapshot_Date", "loaded_at")).alias("load")))
    w = Window.partitionBy("ETF_Ticker").orderBy("known")
    days = lots.select("Snapshot_Date").distinct()
    newest = F.lit(days.agg(F.max("Snapshot_Date")).first()[0]).cast("date")
    spans = loads.filter(F.col("known") <= newest).select(
        "ETF_Ticker", "known", F.max("load").over(w).alias("load"), F.lead("known").over(w).alias("next"))
    day = F.explode(F.sequence("known", F.coalesce(F.date_sub("next", 1), newest)))
    return (spans.select(day.alias("Snapshot_Date"), "ETF_Ticker", F.col("load.Snapshot_Date").alias("Source_Date"), "load.loaded_at")
            .join(F.broadcast(days), "Snapshot_Date", "left_semi"))


def stack_batches(*batches: DataFrame) -> DataFrame:
    """Union cleaned batches by column name, filling missing columns with NULL.

    Providers' cleaned files may lack a value, weight or shares column; the
    union keeps every batch whole and leaves absent measures NULL.
    """
    if not batches:
        raise ValueError("stack_batches needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def dedupe_lots(lots: DataFrame) -> DataFrame:
    """Rows equal in source path, line and load time are copies: keep one.

    Because such rows are equal in every column, a plain ``distinct`` is
    exact; it plans as a hash aggregate with map-side combining, whereas
    keeping the first row per identity key would need a sort aggregate.
    """
    return lots.distinct()


def _lots_of(lots: DataFrame, loads: DataFrame, dates: DateList, columns: Sequence[str] = LOT_COLUMNS) -> DataFrame:
    """Lots by ``Source_Date``; for given run dates only from the dates of the loads that serve them."""
    body = lots.select("Snapshot_Date", *columns).withColumnRenamed(
        "Snapshot_Date", "Source_Date")
    if dates is not None:
        needed = [r[0] for r in loads.select("Source_Date").distinct().collect()]
        body = body.filter(F.col("Source_Date").isin(needed))
    return body


def merge_holdings(lots: DataFrame, dates: DateList = None, sources: DataFrame | None = None,
                   measures: Sequence[str] | None = None, views: Sequence[str] = ()) -> DataFrame:
    """Per run date, every fund's latest good load, values unchanged.

    ``sources`` names the load that each fund uses on each run date, where the
    caller knows it; otherwise the loads are found from the lots.  ``measures``
    names the measures that the caller needs (all by default).  Copies are found by
    comparing all columns, so measures left out here are the only ones not shuffled.
    ``views`` names columns of ``sources`` to keep, which tell its loads apart.

    Columns: Snapshot_Date, Source_Date, the lot columns and the views.  Only the loads
    that serve some requested run date are read: for given dates their
    source dates (one value per day) become a literal filter that prunes
    dated partitions, and a semi-join on the load keys drops superseded
    loads before the de-duplication shuffle.
    """
    wanted = as_dates(dates)
    src = (fund_sources(lots, wanted) if sources is None else sources).select(
        "Snapshot_Date", "ETF_Ticker", "Source_Date", "loaded_at", *views)
    keys = src.select("ETF_Ticker", "Source_Date", "loaded_at").distinct()
    columns = [c for c in LOT_COLUMNS if measures is None or c in LOT_NAMES or c in measures]
    body = _lots_of(lots, keys, wanted, columns)
    # The keys are distinct, so this inner join keeps each lot once.  A semi-join would be
    # pushed below a union of stored and new lots, whose parts then differ in partitions.
    body = body.join(keys, ["ETF_Ticker", "Source_Date", "loaded_at"])
    body = dedupe_lots(body.select("Source_Date", *columns))
    joined = src.join(body, ["ETF_Ticker", "Source_Date", "loaded_at"])
    return joined.select("Snapshot_Date", "Source_Date", *columns, *views)


def snapshots_of(lots: DataFrame, *dates) -> list[DataFrame]:
    """snapshot(D) for each given date, planned as one snapshot of all of
    them and split by date, so the shared scans and shuffles run once."""
    both = snapshot(lots, list(dates))
    return [both.filter(F.col("Snapshot_Date") == lit_date(d)) for d in dates]


def normalize_positions(lots: DataFrame) -> DataFrame:
    """Trim and upper-case tickers; keep finite, positive share counts."""
    return (lots.withColumn("Holding_Ticker", normalize_ticker("Holding_Ticker"))
            .filter(is_finite_positive("Shares")))


def snapshot(lots: DataFrame, dates: DateList = None, sources: DataFrame | None = None,
             measures: Sequence[str] | None = None, views: Sequence[str] = ()) -> DataFrame:
    """snapshot(D) for every run date (or the given ones), positions cleaned.

    ``measures`` needs to hold Shares where it is given (see ``merge_holdings``).
    """
    return normalize_positions(merge_holdings(lots, dates, sources, measures, views))


def report_as_of(reports: DataFrame) -> DataFrame:
    """Per report date and fund: File_Date of the latest report row.

    Ties on load time go to the greatest File_Date.
    """
    return (reports.groupBy("Report_Date", "ETF_Ticker")
            .agg(F.max_by("File_Date", F.struct("loaded_at", "File_Date"))
                 .alias("As_Of_Date")))


def attach_as_of_date(snap: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each fund's reported as-of date for the run date (left join)."""
    as_of = report_as_of(reports).withColumnRenamed("Report_Date", "Snapshot_Date")
    return snap.join(as_of, ["Snapshot_Date", "ETF_Ticker"], "left")


def fund_as_of(snap: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per run date and fund present in the snapshot."""
    funds = snap.select("Snapshot_Date", "ETF_Ticker").distinct()
    return attach_as_of_date(funds, reports).select(
        "Snapshot_Date", "ETF_Ticker", "As_Of_Date")


def security_totals(snap: DataFrame, views: Sequence[str] = ()) -> DataFrame:
    """Shares summed per run date and security (partial aggregation first).

    With ``views``, which are boolean columns, there is one total for each, of the
    lots where it is true; it is NULL if there are none.
    """
    totals = [exact_sum(F.when(F.col(v), F.col("Shares"))).alias(f"{v}_Total") for v in views]
    return snap.groupBy("Snapshot_Date", "Holding_Ticker").agg(*totals or [exact_sum("Shares").alias("Total_Market_Shares")])


def contribution_ratio(snap: DataFrame) -> DataFrame:
    """Each lot's share of all tracked funds' holdings of the security.

    The total is aggregated and joined back rather than computed with a
    window: a security held by nearly every fund would otherwise put all of
    its lots into one window partition, which AQE cannot split.
    """
    totals = security_totals(snap)
    out = snap.join(totals, ["Snapshot_Date", "Holding_Ticker"])
    return out.withColumn("Contribution_Ratio",
                          F.col("Shares") / F.col("Total_Market_Shares"))


def flag_data_risk(df: DataFrame, min_ratio: float = 0.05,
                   min_lag: int = 3) -> DataFrame:
    """Material (ratio) and stale (lag) lots; both bounds inclusive."""
    return df.withColumn(
        "Data_Risk",
        (F.col("Contribution_Ratio") >= F.lit(min_ratio))
        & (F.col("Days_Lag") >= F.lit(min_lag)))


SNAPSHOT_COLUMNS = [
    "Snapshot_Date", "As_Of_Date", "ETF_Ticker", "Holding_Ticker",
    "Holding_Name", "Shares", "Market_Value", "Weight_Percent",
    "Total_Market_Shares", "Contribution_Ratio", "Days_Lag", "Data_Risk",
    "source_path", "line_no",
]


def daily_snapshot(lots: DataFrame, reports: DataFrame, dates: DateList = None,
                   min_ratio: float = 0.05, min_lag: int = 3,
                   sources: DataFrame | None = None) -> DataFrame:
    """The analysed snapshot: as-of date, lag, ownership share and risk flag.

    As-of dates join the small table of loads, and lots are shuffled by date and
    security once, for dropping copies and for the ownership share alike.
    """
    src = (fund_sources(lots, dates) if sources is None else sources).select(
        "Snapshot_Date", "ETF_Ticker", "Source_Date", "loaded_at")
    body = _lots_of(lots, src, dates)
    served = attach_as_of_date(src, reports).join(body, ["ETF_Ticker", "Source_Date", "loaded_at"])
    snap = dedupe_lots(normalize_positions(served).repartition("Snapshot_Date", "Holding_Ticker"))
    snap = snap.withColumn("Days_Lag", business_day_lag("As_Of_Date", "Snapshot_Date"))
    snap = contribution_ratio(snap)
    snap = flag_data_risk(snap, min_ratio, min_lag)
    return snap.select(SNAPSHOT_COLUMNS)


def risk_summary(snap: DataFrame) -> DataFrame:
    """Per run date: lots, lots at risk and funds with a lot at risk."""
    return (snap.groupBy("Snapshot_Date")
            .agg(F.count(F.lit(1)).alias("Lots"),
                 F.count_if(F.col("Data_Risk")).alias("Risk_Lots"),
                 F.count_distinct(F.when(F.col("Data_Risk"), F.col("ETF_Ticker")))
                 .alias("Risk_Funds")))


def check_ratio_sums(ratios: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Securities whose contribution ratios do not sum to one on a date."""
    sums = (ratios.groupBy("Snapshot_Date", "Holding_Ticker")
            .agg(F.sum("Contribution_Ratio").alias("Ratio_Sum")))
    return sums.filter(F.abs(F.col("Ratio_Sum") - 1.0) > F.lit(tol))


def implied_price(df: DataFrame, value_col: str = "Market_Value") -> DataFrame:
    """Price per share implied by the provider's market value."""
    shares, value = F.col("Shares"), F.col(value_col)
    return df.withColumn(
        "Implied_Price",
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when(shares > 0, value / shares).otherwise(F.lit(0.0)))


def coverage_gaps(lots: DataFrame) -> DataFrame:
    """Run dates on which a fund had no load and carried earlier holdings."""
    src = fund_sources(lots)
    gaps = src.filter(F.col("Source_Date") < F.col("Snapshot_Date"))
    return gaps.select(
        "Snapshot_Date", "ETF_Ticker", "Source_Date",
        (F.col("idx") - F.col("src_idx")).cast("int").alias("Days_Carried"))


def ownership_concentration(snap: DataFrame) -> DataFrame:
    """Per run date and security: holders, total shares and the top fund.

    Shares are first summed per fund (map-side combined), so a security held
    by every fund costs one row per fund in the second aggregation.
    """
    per_fund = (snap.groupBy("Snapshot_Date", "Holding_Ticker", "ETF_Ticker")
                .agg(exact_sum("Shares").alias("fund_shares")))
    out = (per_fund.groupBy("Snapshot_Date", "Holding_Ticker")
           .agg(F.count(F.lit(1)).alias("Holders"),
                exact_sum("fund_shares").alias("Total_Market_Shares"),
                F.min_by(F.struct("ETF_Ticker", "fund_shares"),
                         F.struct(-F.col("fund_shares"), F.col("ETF_Ticker")))
                .alias("top")))
    return out.select(
        "Snapshot_Date", "Holding_Ticker", "Holders", "Total_Market_Shares",
        F.col("top.ETF_Ticker").alias("Top_Fund"),
        (F.col("top.fund_shares") / F.col("Total_Market_Shares"))
        .alias("Top_Fund_Share"))


def stale_exposure(analysed: DataFrame, min_lag: int = 3) -> DataFrame:
    """Per run date and security: how much of its tracked holdings sits in
    funds whose file is stale (lag of ``min_lag`` weekdays or more) or undated.

    Input is the analysed snapshot (``daily_snapshot``), whose ``Days_Lag`` is
    999 for undated files, so those count as stale.
    """
    stale = F.col("Days_Lag") >= F.lit(min_lag)
    out = (analysed.groupBy("Snapshot_Date", "Holding_Ticker")
           .agg(exact_sum("Shares").alias("Total_Market_Shares"),
                F.coalesce(exact_sum(F.when(stale, F.col("Shares"))), F.lit(0.0))
                .alias("Stale_Shares"),
                F.count_distinct("ETF_Ticker").alias("Holders"),
                F.count_distinct(F.when(stale, F.col("ETF_Ticker"))).alias("Stale_Holders")))
    return out.withColumn("Stale_Share",
                          F.col("Stale_Shares") / F.col("Total_Market_Shares"))


def approx_holder_counts(snap: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct holders per date and security.

    The sketches have 2^``precision`` registers (an error of about one per cent),
    but one of a security with few holders takes only as much room as these need.
    """
    out = (snap.groupBy("Snapshot_Date", "Holding_Ticker")
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ETF_Ticker", precision)).alias("est"),
                exact_sum("Shares").alias("Total_Market_Shares")))
    return out.select(
        "Snapshot_Date", "Holding_Ticker",
        F.greatest(F.col("est"), F.lit(1)).cast("long").alias("Approx_Holders"),
        "Total_Market_Shares")


def latest_dates(df: DataFrame, n: int = 2, date_col: str = "Snapshot_Date") -> DataFrame:
    """The n newest distinct dates with Date_Rank 1 for the newest."""
    top = df.select(date_col).distinct().orderBy(F.col(date_col).desc()).limit(n)
    w = Window.orderBy(F.col(date_col).desc())
    return top.withColumn("Date_Rank", F.row_number().over(w).cast("int"))


def require_two_dates(df: DataFrame, date_col: str = "Snapshot_Date",
                      given: tuple | None = None) -> tuple[dt.date, dt.date]:
    """Return (newest, previous) dates or stop with a clear message.

    Only the two date values reach the driver; they then become literal
    filters, which lets dated reads prune partitions.
    """
    if given is not None:
        d, p = (as_dates(list(given)) or [None, None])
        return d, p
    rows = [r[0] for r in df.select(date_col).distinct()
            .orderBy(F.col(date_col).desc()).limit(2).collect()]
    if len(rows) < 2:
        raise ValueError(
            f"comparison needs at least two {date_col} values, found {len(rows)}")
    return rows[0], rows[1]


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the snapshot queries return.
# Tests run it over the same tables, registered as views under their names.

_WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"

SNAPSHOT_CTE = rf"""
lots AS (
  SELECT * FROM holding_lots
  QUALIFY row_number() OVER (PARTITION BY source_path, line_no, loaded_at) = 1
),
run_dates AS (SELECT DISTINCT Snapshot_Date AS D FROM holding_lots),
fund_loads AS (
  SELECT ETF_Ticker, Snapshot_Date AS S, max(loaded_at) AS L
  FROM holding_lots GROUP BY ETF_Ticker, Snapshot_Date
),
sources AS (
  SELECT r.D, f.ETF_Ticker, max(f.S) AS S
  FROM run_dates r JOIN fund_loads f ON f.S <= r.D
  GROUP BY r.D, f.ETF_Ticker
),
merged AS (
  SELECT s.D AS Snapshot_Date, s.S AS Source_Date, l.ETF_Ticker, l.Holding_Ticker,
         l.Holding_Name, l.Shares, l.Market_Value, l.Weight_Percent, l.source_path,
         l.line_no, l.loaded_at
  FROM sources s
  JOIN fund_loads f ON f.ETF_Ticker = s.ETF_Ticker AND f.S = s.S
  JOIN lots l ON l.ETF_Ticker = s.ETF_Ticker AND l.Snapshot_Date = s.S
             AND l.loaded_at = f.L
),
snap AS (
  SELECT * REPLACE (upper(regexp_replace(Holding_Ticker,
           '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) AS Holding_Ticker)
  FROM merged
  WHERE Shares > 0 AND NOT isnan(Shares) AND NOT isinf(Shares)
)"""

MERGED_HOLDINGS_SQL = f"WITH {SNAPSHOT_CTE}\nSELECT * FROM merged"

NORMALIZED_POSITIONS_SQL = rf"""
SELECT * REPLACE (upper(regexp_replace(Holding_Ticker,
         '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) AS Holding_Ticker)
FROM holding_lots
WHERE Shares > 0 AND NOT isnan(Shares) AND NOT isinf(Shares)"""

CONTRIBUTION_RATIO_SQL = f"""WITH {SNAPSHOT_CTE},
totals AS (SELECT Snapshot_Date, Holding_Ticker, CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS Total_Market_Shares
           FROM snap GROUP BY ALL)
SELECT s.Snapshot_Date, s.ETF_Ticker, s.Holding_Ticker, s.source_path, s.line_no,
       s.Shares, t.Total_Market_Shares, s.Shares / t.Total_Market_Shares AS Contribution_Ratio
FROM snap s JOIN totals t USING (Snapshot_Date, Holding_Ticker)"""

_LAG_SQL = """CASE WHEN {a} IS NULL THEN 999 ELSE CAST(
  (5 * ((date_diff('day', DATE '1970-01-05', {r}) - ((date_diff('day', DATE '1970-01-05', {r}) % 7 + 7) % 7)) // 7)
   + least((date_diff('day', DATE '1970-01-05', {r}) % 7 + 7) % 7, 5))
  - (5 * ((date_diff('day', DATE '1970-01-05', {a}) - ((date_diff('day', DATE '1970-01-05', {a}) % 7 + 7) % 7)) // 7)
   + least((date_diff('day', DATE '1970-01-05', {a}) % 7 + 7) % 7, 5)) AS INTEGER) END"""

AS_OF_CTE = """as_of AS (
  SELECT Report_Date, ETF_Ticker,
         arg_max({'d': File_Date}, (loaded_at, File_Date)).d AS As_Of_Date
  FROM fund_reports GROUP BY ALL
)"""

FUND_AS_OF_SQL = f"""WITH {SNAPSHOT_CTE}, {AS_OF_CTE}
SELECT f.Snapshot_Date, f.ETF_Ticker, a.As_Of_Date
FROM (SELECT DISTINCT Snapshot_Date, ETF_Ticker FROM snap) f
LEFT JOIN as_of a ON a.Report_Date = f.Snapshot_Date AND a.ETF_Ticker = f.ETF_Ticker"""

RISK_SUMMARY_SQL = f"""WITH {SNAPSHOT_CTE}, {AS_OF_CTE},
totals AS (SELECT Snapshot_Date, Holding_Ticker, CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS T
           FROM snap GROUP BY ALL),
flagged AS (
  SELECT s.Snapshot_Date, s.ETF_Ticker,
         s.Shares / t.T >= 0.05
         AND {_LAG_SQL.format(a="a.As_Of_Date", r="s.Snapshot_Date")} >= 3 AS risk
  FROM snap s JOIN totals t USING (Snapshot_Date, Holding_Ticker)
  LEFT JOIN as_of a ON a.Report_Date = s.Snapshot_Date AND a.ETF_Ticker = s.ETF_Ticker
)
SELECT Snapshot_Date, count(*)::BIGINT AS Lots, count_if(risk)::BIGINT AS Risk_Lots,
       count(DISTINCT CASE WHEN risk THEN ETF_Ticker END)::BIGINT AS Risk_Funds
FROM flagged GROUP BY ALL"""

LATEST_DATES_SQL = """
SELECT Snapshot_Date, CAST(row_number() OVER (ORDER BY Snapshot_Date DESC) AS INTEGER) AS Date_Rank
FROM (SELECT DISTINCT Snapshot_Date FROM holding_lots)
ORDER BY Snapshot_Date DESC LIMIT 2"""

COVERAGE_GAPS_SQL = f"""WITH {SNAPSHOT_CTE},
idx AS (SELECT D, row_number() OVER (ORDER BY D) AS i FROM run_dates)
SELECT s.D AS Snapshot_Date, s.ETF_Ticker, s.S AS Source_Date,
       CAST((SELECT count(*) FROM run_dates r WHERE r.D > s.S AND r.D <= s.D) AS INTEGER)
         AS Days_Carried
FROM sources s WHERE s.S < s.D"""

OWNERSHIP_CONCENTRATION_SQL = f"""WITH {SNAPSHOT_CTE},
per_fund AS (SELECT Snapshot_Date, Holding_Ticker, ETF_Ticker,
                    CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS fs
             FROM snap GROUP BY ALL)
SELECT Snapshot_Date, Holding_Ticker, count(*)::BIGINT AS Holders,
       CAST(sum(CAST(fs AS DECIMAL(38,10))) AS DOUBLE) AS Total_Market_Shares,
       arg_min(ETF_Ticker, (-fs, ETF_Ticker)) AS Top_Fund,
       max(fs) / CAST(sum(CAST(fs AS DECIMAL(38,10))) AS DOUBLE) AS Top_Fund_Share
FROM per_fund GROUP BY ALL"""

STALE_EXPOSURE_SQL = f"""WITH {SNAPSHOT_CTE}, {AS_OF_CTE},
lagged AS (
  SELECT s.Snapshot_Date, s.Holding_Ticker, s.ETF_Ticker, s.Shares,
         {_LAG_SQL.format(a="a.As_Of_Date", r="s.Snapshot_Date")} >= 3 AS stale
  FROM snap s
  LEFT JOIN as_of a ON a.Report_Date = s.Snapshot_Date AND a.ETF_Ticker = s.ETF_Ticker
)
SELECT Snapshot_Date, Holding_Ticker,
       CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS Total_Market_Shares,
       coalesce(CAST(sum(CAST(CASE WHEN stale THEN Shares END AS DECIMAL(38,10))) AS DOUBLE), 0)
         AS Stale_Shares,
       count(DISTINCT ETF_Ticker)::BIGINT AS Holders,
       count(DISTINCT CASE WHEN stale THEN ETF_Ticker END)::BIGINT AS Stale_Holders,
       coalesce(CAST(sum(CAST(CASE WHEN stale THEN Shares END AS DECIMAL(38,10))) AS DOUBLE), 0)
         / CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS Stale_Share
FROM lagged GROUP BY ALL"""

IMPLIED_PRICE_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT Snapshot_Date, ETF_Ticker, Holding_Ticker, source_path, line_no, Shares, Market_Value,
       CASE WHEN Market_Value IS NULL THEN NULL WHEN Shares > 0 THEN Market_Value / Shares
            ELSE 0 END AS Implied_Price
FROM snap"""
