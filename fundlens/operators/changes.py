"""What each fund bought and sold between run dates.

Two-date reports take the dates as literals (found once by
``require_two_dates``) so dated scans prune.  The all-days variants shift
each date's aggregate onto the next run date with an equi-join on the date
calendar, so every consecutive pair is compared in one job without a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import exact_sum
from fundlens.operators.snapshot import SNAPSHOT_CTE, date_index, implied_price

KEY = ["ETF_Ticker", "Holding_Ticker"]


def position_sums(snap: DataFrame) -> DataFrame:
    """Shares per run date, fund and security (lots summed)."""
    return snap.groupBy("Snapshot_Date", *KEY).agg(exact_sum("Shares").alias("Shares"))


def _delta_columns(df: DataFrame) -> DataFrame:
    today = F.coalesce(F.col("Shares_Today"), F.lit(0.0))
    prev = F.coalesce(F.col("Shares_Prev"), F.lit(0.0))
    out = (df.withColumn("Shares_Today", today).withColumn("Shares_Prev", prev)
           .withColumn("Delta_Shares", F.bround(today - prev, 4)))
    return out.filter(F.col("Delta_Shares") != 0)


def position_delta(today: DataFrame, prev: DataFrame) -> DataFrame:
    """Per fund and security: shares on two dates and the rounded change.

    Lots are summed first so the full outer join is one-to-one; a pair that
    is missing on one side counts 0 there, so opens and exits appear.
    """
    t = today.groupBy(*KEY).agg(exact_sum("Shares").alias("Shares_Today"))
    p = prev.groupBy(*KEY).agg(exact_sum("Shares").alias("Shares_Prev"))
    out = _delta_columns(t.join(p, KEY, "full_outer"))
    return out.select(*KEY, "Shares_Today", "Shares_Prev", "Delta_Shares")


def _shift_to_next(df: DataFrame, cal: DataFrame) -> DataFrame:
    """Relabel rows of each run date with the next run date (Prev_Date kept)."""
    nxt = cal.select(F.col("Run_Date").alias("Prev_Date"),
                     (F.col("idx") + 1).alias("next_idx"))
    nxt = nxt.join(cal.select(F.col("Run_Date").alias("Snapshot_Date"),
                              F.col("idx").alias("next_idx")), "next_idx")
    return df.withColumnRenamed("Snapshot_Date", "Prev_Date").join(
        F.broadcast(nxt.drop("next_idx")), "Prev_Date")


def paired_positions(snap: DataFrame, lots: DataFrame | None = None) -> DataFrame:
    """Each position's summed shares on every run date and on the one before.

    A side on which the fund lacks the security is NULL.  With ``lots``, a run
    date counts even when none of its lots was valid.
    """
    sums = position_sums(snap)
    cal = date_index(snap if lots is None else lots)
    today = sums.withColumnRenamed("Shares", "Shares_Today")
    prev = _shift_to_next(sums, cal).withColumnRenamed("Shares", "Shares_Prev")
    pairs = F.broadcast(_shift_to_next(
        cal.select(F.col("Run_Date").alias("Snapshot_Date")), cal))
    today = today.join(pairs, "Snapshot_Date")  # drops the oldest date
    return today.join(prev, ["Snapshot_Date", "Prev_Date", *KEY], "full_outer")


def position_changes_all_days(snap: DataFrame, lots: DataFrame | None = None) -> DataFrame:
    """position_delta for every consecutive pair of run dates in one job."""
    return _delta_columns(paired_positions(snap, lots)).select(
        "Snapshot_Date", "Prev_Date", *KEY, "Shares_Today", "Shares_Prev", "Delta_Shares")


def largest_first() -> list[Column]:
    """The order of reports of valued changes."""
    return [F.abs("Market_Value_Delta").desc(), F.col("ETF_Ticker"), F.col("Holding_Ticker")]


def value_changes(delta: DataFrame, enriched_today: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Value each change at today's price, the same in all of a ticker's lots.

    ``by`` names the date column when several dates are valued at once.
    """
    key = [*by, "Holding_Ticker"]
    prices = enriched_today.groupBy(*key).agg(F.max("Price").alias("Price"))
    return delta.join(prices, key, "left").withColumn(
        "Market_Value_Delta", F.col("Delta_Shares") * F.coalesce(F.col("Price"), F.lit(0.0)))


def value_delta(delta: DataFrame, enriched_today: DataFrame) -> DataFrame:
    """Changes between two dates with their value; largest absolute value first."""
    out = value_changes(delta, enriched_today).select(
        *KEY, "Shares_Today", "Shares_Prev", "Delta_Shares", "Price", "Market_Value_Delta")
    return out.orderBy(*largest_first())


def ticker_prices(bars: DataFrame, run_date, lookback: int = 4) -> DataFrame:
    """Each ticker's bar price for a run date (its resolved market date)."""
    from fundlens.operators.prices import best_bars, market_date_map
    day = F.lit(run_date).cast("date")
    p = (market_date_map(bars, lookback).filter(F.col("Snapshot_Date") == day)
         .select("Price_Date"))
    return best_bars(bars).join(F.broadcast(p), "Price_Date").select(
        F.col("Ticker").alias("Holding_Ticker"), "Price")


def value_attribution(today: DataFrame, prev: DataFrame, bars: DataFrame,
                      run_date, prev_date) -> DataFrame:
    """Split each position's value change into a share effect and a price effect.

    Value_Change = Share_Effect + Price_Effect, with Share_Effect the share
    change at the earlier price and Price_Effect today's shares times the
    price change.  Prices are the market's bars for each run date, so exits
    and opens are valued too; a missing price leaves the terms that need it
    NULL.
    """
    t = today.groupBy(*KEY).agg(exact_sum("Shares").alias("Shares_Today"))
    p = prev.groupBy(*KEY).agg(exact_sum("Shares").alias("Shares_Prev"))
    j = t.join(p, KEY, "full_outer")
    j = (j.withColumn("Shares_Today", F.coalesce("Shares_Today", F.lit(0.0)))
         .withColumn("Shares_Prev", F.coalesce("Shares_Prev", F.lit(0.0))))
    pt = ticker_prices(bars, run_date).withColumnRenamed("Price", "Price_Today")
    pp = ticker_prices(bars, prev_date).withColumnRenamed("Price", "Price_Prev")
    j = j.join(pt, "Holding_Ticker", "left").join(pp, "Holding_Ticker", "left")
    st, sp = F.col("Shares_Today"), F.col("Shares_Prev")
    prt, prp = F.col("Price_Today"), F.col("Price_Prev")
    out = j.select(
        *KEY, "Shares_Prev", "Shares_Today", "Price_Prev", "Price_Today",
        (sp * prp).alias("Value_Prev"), (st * prt).alias("Value_Today"),
        (st * prt - sp * prp).alias("Value_Change"),
        ((st - sp) * prp).alias("Share_Effect"),
        (st * (prt - prp)).alias("Price_Effect"))
    return out.orderBy(F.abs(F.coalesce("Value_Change", F.lit(0.0))).desc(),
                       "ETF_Ticker", "Holding_Ticker")


SIGNAL_CODES = {
    1: "1_buy_into_strength",
    2: "2_buy_the_dip",
    3: "3_sell_into_strength",
    4: "4_sell_into_weakness",
    5: "5_no_clear_signal",
}


def _signal_columns(df: DataFrame) -> DataFrame:
    t1, t = F.col("Implied_Price_T1"), F.col("Implied_Price_T")
    ds = F.col("Shares_T") - F.col("Shares_T1")
    pct = F.when(t1 > 0, (t - t1) / t1).otherwise(F.lit(0.0))
    df = df.withColumn("Delta_Shares", ds).withColumn("Delta_Price_Pct", pct)
    d, p = F.col("Delta_Shares"), F.col("Delta_Price_Pct")
    sig = (F.when((d > 0) & (p > 0), SIGNAL_CODES[1])
           .when((d > 0) & (p < 0), SIGNAL_CODES[2])
           .when((d < 0) & (p > 0), SIGNAL_CODES[3])
           .when((d < 0) & (p < 0), SIGNAL_CODES[4])
           .otherwise(SIGNAL_CODES[5]))
    return df.withColumn("Flow_Signal", sig).filter(d != 0)


SIGNAL_COLUMNS = ["ETF_Ticker", "Holding_Ticker", "Shares_T1", "Implied_Price_T1",
                  "Shares_T", "Implied_Price_T", "Delta_Shares", "Delta_Price_Pct",
                  "Flow_Signal"]


def _lot_side(snap: DataFrame, suffix: str) -> DataFrame:
    s = implied_price(snap)
    return s.select(*KEY, F.col("Shares").alias(f"Shares_{suffix}"),
                    F.col("Implied_Price").alias(f"Implied_Price_{suffix}"),
                    *[c for c in ("Snapshot_Date",) if c in s.columns])


def price_volume_signals(prev: DataFrame, today: DataFrame,
                         aggregate_lots: bool = False) -> DataFrame:
    """Pair positions held on both dates; label share vs implied-price change.

    By default every lot of the earlier date meets every lot of the later
    date with the same fund and security, as the report defines it; with
    ``aggregate_lots`` the lots are first summed (shares and value) so the
    join is one-to-one.
    """
    if aggregate_lots:
        prev = prev.groupBy(*KEY).agg(F.sum("Shares").alias("Shares"),
                                      F.sum("Market_Value").alias("Market_Value"))
        today = today.groupBy(*KEY).agg(F.sum("Shares").alias("Shares"),
                                        F.sum("Market_Value").alias("Market_Value"))
    p = _lot_side(prev.select(*KEY, "Shares", "Market_Value"), "T1")
    t = _lot_side(today.select(*KEY, "Shares", "Market_Value"), "T")
    out = _signal_columns(p.join(t, KEY))
    return out.select(SIGNAL_COLUMNS).orderBy(F.col("Delta_Shares").desc())


# Run dates whose lots are compared in one group; the first of the next group's dates is copied.
DATES_PER_GROUP = 8


def signals_all_days(snap: DataFrame, lots: DataFrame | None = None) -> DataFrame:
    """price_volume_signals for every consecutive pair of run dates (of ``lots``, if given).

    A position's lots of one run date are gathered in a list, and lists of neighbouring
    dates meet in a window, so lots are shuffled once and not once for each side.  Their
    pairs, which may be far more than the lots, are only made after that.
    """
    cal = date_index(snap if lots is None else lots).select(F.col("Run_Date").alias("Snapshot_Date"), "idx")
    held = implied_price(snap).dropna(subset=KEY).select("Snapshot_Date", *KEY, "Shares", "Implied_Price")
    # A date is in the group where it is the later one, and in the next date's group.
    groups = F.array_distinct(F.transform(F.array("idx", F.col("idx") + 1), lambda i: F.floor(i / DATES_PER_GROUP)))
    dated = (held.join(F.broadcast(cal), "Snapshot_Date").withColumn("group", F.explode(groups))
             .repartition(*KEY, "group").groupBy(*KEY, "group", "idx", "Snapshot_Date")
             .agg(F.collect_list(F.struct("Shares", "Implied_Price")).alias("Lots")))
    before = F.lag(F.struct("idx", "Snapshot_Date", "Lots")).over(Window.partitionBy(*KEY, "group").orderBy("idx"))
    pairs = dated.withColumn("before", before).filter(F.col("before.idx") == F.col("idx") - 1)
    out = (pairs.select("Snapshot_Date", F.col("before.Snapshot_Date").alias("Prev_Date"), *KEY, "Lots", F.explode("before.Lots").alias("T1"))
           .select("Snapshot_Date", "Prev_Date", *KEY, "T1", F.explode("Lots").alias("T"))
           .select("Snapshot_Date", "Prev_Date", *KEY, *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in ("T1", "T")
                                                         for c in ("Shares", "Implied_Price")]))
    return _signal_columns(out).select("Snapshot_Date", "Prev_Date", *SIGNAL_COLUMNS)


def security_flows(signals: DataFrame, by_date: bool = False) -> DataFrame:
    """Net share flow per security across the funds whose positions changed."""
    keys = (["Snapshot_Date"] if by_date else []) + ["Holding_Ticker"]
    out = (signals.groupBy(*keys)
           .agg(exact_sum("Delta_Shares").alias("Total_Net_Shares"),
                F.count_distinct("ETF_Ticker").alias("ETF_Count_Changed"),
                F.avg("Delta_Price_Pct").alias("Avg_Price_Change_Pct")))
    if by_date:
        return out
    return out.orderBy(F.col("Total_Net_Shares").desc(), "Holding_Ticker")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the change queries.

_SUMS_CTE = f"""{SNAPSHOT_CTE},
sums AS (SELECT Snapshot_Date, ETF_Ticker, Holding_Ticker, CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS Shares
         FROM snap GROUP BY ALL),
cal AS (SELECT D, lag(D) OVER (ORDER BY D) AS P FROM run_dates),
two AS (SELECT max(D) AS D, max(P) FILTER (WHERE D = (SELECT max(D) FROM run_dates)) AS P
        FROM cal)"""

POSITION_CHANGES_ALL_DAYS_SQL = f"""WITH {_SUMS_CTE},
t AS (SELECT c.D, c.P, s.ETF_Ticker, s.Holding_Ticker, s.Shares
      FROM cal c JOIN sums s ON s.Snapshot_Date = c.D WHERE c.P IS NOT NULL),
p AS (SELECT c.D, c.P, s.ETF_Ticker, s.Holding_Ticker, s.Shares
      FROM cal c JOIN sums s ON s.Snapshot_Date = c.P),
j AS (
  SELECT coalesce(t.D, p.D) AS Snapshot_Date, coalesce(t.P, p.P) AS Prev_Date,
         coalesce(t.ETF_Ticker, p.ETF_Ticker) AS ETF_Ticker,
         coalesce(t.Holding_Ticker, p.Holding_Ticker) AS Holding_Ticker,
         coalesce(t.Shares, 0) AS Shares_Today, coalesce(p.Shares, 0) AS Shares_Prev
  FROM t FULL OUTER JOIN p ON t.D = p.D AND t.ETF_Ticker = p.ETF_Ticker
                          AND t.Holding_Ticker = p.Holding_Ticker
)
SELECT *, round_even(Shares_Today - Shares_Prev, 4) AS Delta_Shares
FROM j WHERE round_even(Shares_Today - Shares_Prev, 4) <> 0"""

POSITION_DELTA_SQL = f"""WITH {_SUMS_CTE},
t AS (SELECT ETF_Ticker, Holding_Ticker, Shares FROM sums
      WHERE Snapshot_Date = (SELECT D FROM two)),
p AS (SELECT ETF_Ticker, Holding_Ticker, Shares FROM sums
      WHERE Snapshot_Date = (SELECT P FROM two)),
j AS (
  SELECT coalesce(t.ETF_Ticker, p.ETF_Ticker) AS ETF_Ticker,
         coalesce(t.Holding_Ticker, p.Holding_Ticker) AS Holding_Ticker,
         coalesce(t.Shares, 0) AS Shares_Today, coalesce(p.Shares, 0) AS Shares_Prev
  FROM t FULL OUTER JOIN p ON t.ETF_Ticker = p.ETF_Ticker
                          AND t.Holding_Ticker = p.Holding_Ticker
)
SELECT ETF_Ticker, Holding_Ticker, Shares_Today, Shares_Prev,
       round_even(Shares_Today - Shares_Prev, 4) AS Delta_Shares
FROM j WHERE round_even(Shares_Today - Shares_Prev, 4) <> 0"""

_SIGNAL_CASE = """CASE WHEN Delta_Shares > 0 AND Delta_Price_Pct > 0 THEN '1_buy_into_strength'
       WHEN Delta_Shares > 0 AND Delta_Price_Pct < 0 THEN '2_buy_the_dip'
       WHEN Delta_Shares < 0 AND Delta_Price_Pct > 0 THEN '3_sell_into_strength'
       WHEN Delta_Shares < 0 AND Delta_Price_Pct < 0 THEN '4_sell_into_weakness'
       ELSE '5_no_clear_signal' END"""

_IMPLIED = """ip AS (SELECT *, CASE WHEN Market_Value IS NULL THEN NULL WHEN Shares > 0
                          THEN Market_Value / Shares ELSE 0 END AS IP FROM snap)"""

PRICE_VOLUME_SIGNALS_SQL = f"""WITH {_SUMS_CTE}, {_IMPLIED},
j AS (
  SELECT a.ETF_Ticker, a.Holding_Ticker, a.Shares AS Shares_T1, a.IP AS Implied_Price_T1,
         b.Shares AS Shares_T, b.IP AS Implied_Price_T, b.Shares - a.Shares AS Delta_Shares,
         CASE WHEN a.IP > 0 THEN (b.IP - a.IP) / a.IP ELSE 0 END AS Delta_Price_Pct
  FROM ip a JOIN ip b ON a.ETF_Ticker = b.ETF_Ticker AND a.Holding_Ticker = b.Holding_Ticker
  WHERE a.Snapshot_Date = (SELECT P FROM two) AND b.Snapshot_Date = (SELECT D FROM two)
)
SELECT *, {_SIGNAL_CASE} AS Flow_Signal FROM j WHERE Delta_Shares <> 0"""

SIGNALS_ALL_DAYS_SQL = f"""WITH {_SUMS_CTE}, {_IMPLIED},
j AS (
  SELECT c.D AS Snapshot_Date, c.P AS Prev_Date, a.ETF_Ticker, a.Holding_Ticker,
         a.Shares AS Shares_T1, a.IP AS Implied_Price_T1, b.Shares AS Shares_T,
         b.IP AS Implied_Price_T, b.Shares - a.Shares AS Delta_Shares,
         CASE WHEN a.IP > 0 THEN (b.IP - a.IP) / a.IP ELSE 0 END AS Delta_Price_Pct
  FROM cal c JOIN ip a ON a.Snapshot_Date = c.P
  JOIN ip b ON b.Snapshot_Date = c.D AND a.ETF_Ticker = b.ETF_Ticker
           AND a.Holding_Ticker = b.Holding_Ticker
)
SELECT *, {_SIGNAL_CASE} AS Flow_Signal FROM j WHERE Delta_Shares <> 0"""

SECURITY_FLOWS_SQL = f"""WITH s AS ({PRICE_VOLUME_SIGNALS_SQL})
SELECT Holding_Ticker, CAST(sum(CAST(Delta_Shares AS DECIMAL(38,10))) AS DOUBLE) AS Total_Net_Shares,
       count(DISTINCT ETF_Ticker)::BIGINT AS ETF_Count_Changed,
       avg(Delta_Price_Pct) AS Avg_Price_Change_Pct
FROM s GROUP BY ALL"""

SECURITY_FLOWS_ALL_DAYS_SQL = f"""WITH s AS ({SIGNALS_ALL_DAYS_SQL})
SELECT Snapshot_Date, Holding_Ticker, CAST(sum(CAST(Delta_Shares AS DECIMAL(38,10))) AS DOUBLE) AS Total_Net_Shares,
       count(DISTINCT ETF_Ticker)::BIGINT AS ETF_Count_Changed,
       avg(Delta_Price_Pct) AS Avg_Price_Change_Pct
FROM s GROUP BY ALL"""
