"""Holdings followed over many run dates: periods, own trades, streaks, overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import exact_sum, is_finite_positive
from fundlens.operators.changes import KEY, paired_positions
from fundlens.operators.market import NON_EQUITY_CODES, exclude_non_equity
from fundlens.operators.prices import BARS_CTE, PRICE_DATE_CTE, run_date_prices
from fundlens.operators.snapshot import (SNAPSHOT_CTE, date_index, load_spans, normalize_positions,
                                         security_totals)


def holding_periods(lots: DataFrame) -> DataFrame:
    """One row per unbroken period in which a fund held a security.

    A load serves a range of run dates, so periods are joined from such ranges
    and holdings are never multiplied by the dates that carry them forward.
    ``Start_Known`` is false for what a fund held on its first date.
    """
    spans = load_spans(lots)
    body = lots.select("ETF_Ticker", F.col("Snapshot_Date").alias("Source_Date"), "loaded_at",
                       "Holding_Ticker", "Shares", "source_path", "line_no")
    # Lots are brought together by position once, which serves every step below.  Copies
    # of a lot fall into one element of its load's set, which Spark builds by sorting.
    copies = F.collect_set(F.struct("source_path", "line_no", "Shares"))
    held = (normalize_positions(body.join(spans, ["ETF_Ticker", "Source_Date", "loaded_at"])).repartition(*KEY)
            .groupBy(*KEY, "idx", "last_idx").agg(copies.alias("lots"))
            .select(*KEY, "idx", "last_idx", F.explode("lots.Shares").alias("Shares"))
            .groupBy(*KEY, "idx", "last_idx").agg(exact_sum("Shares").alias("Shares")))
    w = Window.partitionBy(*KEY).orderBy("idx")
    starts = F.coalesce(F.lag("last_idx").over(w) + 1 != F.col("idx"), F.lit(True))
    periods = (held.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(w))
               .groupBy(*KEY, "period")
               .agg(F.min("idx").alias("first"), F.max("last_idx").alias("last"),
                    F.min_by("Shares", "idx").alias("First_Shares"), F.max_by("Shares", "idx").alias("Last_Shares"),
                    F.max("Shares").alias("Max_Shares")))
    begun = held.groupBy("ETF_Ticker").agg(F.min("idx").alias("begun"))
    cal = date_index(lots)
    first = F.broadcast(cal.select(F.col("idx").alias("first"), F.col("Run_Date").alias("First_Date"), "n_dates"))
    last = F.broadcast(cal.select(F.col("idx").alias("last"), F.col("Run_Date").alias("Last_Date")))
    return periods.join(begun, "ETF_Ticker").join(first, "first").join(last, "last").select(
        *KEY, "First_Date", "Last_Date", (F.col("last") - F.col("first") + 1).cast("long").alias("Run_Dates"),
        "First_Shares", "Last_Shares", "Max_Shares", (F.col("first") != F.col("begun")).alias("Start_Known"),
        (F.col("last") == F.col("n_dates") - 1).alias("Is_Open"))


def active_trades(snap: DataFrame, lots: DataFrame) -> DataFrame:
    """Share changes split into investors' money and the fund's own trades.

    Money that enters or leaves a fund scales all its positions alike, so the
    median ratio of a fund's positions on two dates is taken as that scale, and
    what it does not explain is the fund's own trade.
    """
    pairs = paired_positions(snap, lots)
    day = ["Snapshot_Date", "Prev_Date", "ETF_Ticker"]
    scale = (pairs.groupBy(*day)
             .agg(F.coalesce(F.median(F.col("Shares_Today") / F.col("Shares_Prev")), F.lit(1.0)).alias("Flow_Factor"),
                  F.count("Shares_Today").alias("now"), F.count("Shares_Prev").alias("before"))
             .filter("now > 0 and before > 0").drop("now", "before"))
    today, prev = F.col("Shares_Today"), F.col("Shares_Prev")
    out = pairs.fillna(0.0, subset=["Shares_Today", "Shares_Prev"]).join(scale, day)
    out = (out.withColumn("Flow_Shares", F.bround(prev * (F.col("Flow_Factor") - 1), 4))
           .withColumn("Active_Shares", F.bround(today - prev * F.col("Flow_Factor"), 4)))
    return out.filter("Flow_Shares != 0 or Active_Shares != 0").select(
        "Snapshot_Date", "Prev_Date", *KEY, "Shares_Today", "Shares_Prev", "Flow_Factor", "Flow_Shares", "Active_Shares")


def accumulation_streaks(snap: DataFrame, lots: DataFrame, bars: DataFrame) -> DataFrame:
    """Runs of dates on which the funds together kept buying or selling a security.

    Each date's total is also handed to the next date as its base, so a security
    that every fund sold still shows the sale, without a row for every date.
    """
    cal = F.broadcast(date_index(lots))
    totals = exclude_non_equity(security_totals(snap)).join(cal, F.col("Snapshot_Date") == F.col("Run_Date"))
    total, none = F.col("Total_Market_Shares"), F.lit(0.0)
    sides = F.array(F.struct(F.col("idx").alias("day"), total.alias("total"), none.alias("base")),
                    F.struct((F.col("idx") + 1).alias("day"), none.alias("total"), total.alias("base")))
    days = (totals.select("Holding_Ticker", "n_dates", F.inline(sides)).filter("day > 0 and day < n_dates")
            .groupBy("Holding_Ticker", "day").agg(F.sum("total").alias("total"), F.sum("base").alias("base"))
            .withColumn("sign", F.signum(F.bround(F.col("total") - F.col("base"), 4))).filter("sign != 0"))
    w = Window.partitionBy("Holding_Ticker", "sign").orderBy("day")
    streaks = (days.withColumn("streak", F.col("day") - F.row_number().over(w))
               .groupBy("Holding_Ticker", "sign", "streak")
               .agg((F.min("day") - 1).alias("from"), F.max("day").alias("to"), F.count(F.lit(1)).alias("Run_Dates"),
                    F.bround(F.max_by("total", "day") - F.min_by("base", "day"), 4).alias("Net_Shares")))
    price = run_date_prices(lots.select("Snapshot_Date"), bars)
    out = streaks
    for end, name in (("from", "Base"), ("to", "End")):
        out = out.join(F.broadcast(cal.select(F.col("idx").alias(end), F.col("Run_Date").alias(f"{name}_Date"))), end)
        at = price.select(F.col("Snapshot_Date").alias(f"{name}_Date"), "Holding_Ticker", F.col("Price").alias(f"{name}_Price"))
        out = out.join(at, [f"{name}_Date", "Holding_Ticker"], "left")
    return out.select("Holding_Ticker", "Base_Date", "End_Date", F.when(F.col("sign") > 0, "up").otherwise("down").alias("Direction"),
                      "Run_Dates", "Net_Shares", (F.col("End_Price") / F.col("Base_Price") - 1).alias("Price_Change_Pct"))


def fund_overlap(snap: DataFrame) -> DataFrame:
    """The common part of any two funds' portfolios, by weight, on one date.

    Only funds that share a security meet, and each task adds up its pairs
    before they are shuffled.
    """
    lots = exclude_non_equity(snap.filter(is_finite_positive("Weight_Percent")))
    held = lots.groupBy(*KEY).agg(F.sum("Weight_Percent").alias("held"))
    whole = held.groupBy("ETF_Ticker").agg(F.sum("held").alias("whole"))
    weights = held.join(whole, "ETF_Ticker").select(*KEY, (F.col("held") / F.col("whole")).alias("weight"))
    a = weights.select("Holding_Ticker", F.col("ETF_Ticker").alias("Fund_A"), F.col("weight").alias("a"))
    b = weights.select("Holding_Ticker", F.col("ETF_Ticker").alias("Fund_B"), F.col("weight").alias("b"))
    return (a.join(b, "Holding_Ticker").filter("Fund_A < Fund_B").groupBy("Fund_A", "Fund_B")
            .agg(F.count(F.lit(1)).alias("Common_Securities"), F.least(F.sum(F.least("a", "b")), F.lit(1.0)).alias("Overlap")))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): what the queries return, date by date.

_DAILY = f"""{SNAPSHOT_CTE},
cal AS (SELECT D, row_number() OVER (ORDER BY D) AS i, count(*) OVER () AS n FROM run_dates),
pos AS (SELECT c.i, c.D, s.ETF_Ticker, s.Holding_Ticker, CAST(sum(CAST(s.Shares AS DECIMAL(38,10))) AS DOUBLE) AS sh
        FROM snap s JOIN cal c ON c.D = s.Snapshot_Date GROUP BY ALL)"""

_EQUITY = "Holding_Ticker NOT IN (" + ", ".join(f"'{c}'" for c in NON_EQUITY_CODES) + ") AND NOT contains(Holding_Ticker, 'CASH')"

HOLDING_PERIODS_SQL = f"""WITH {_DAILY},
islands AS (SELECT *, i - row_number() OVER (PARTITION BY ETF_Ticker, Holding_Ticker ORDER BY i) AS g FROM pos),
begun AS (SELECT ETF_Ticker, min(D) AS b FROM pos GROUP BY ALL)
SELECT ETF_Ticker, Holding_Ticker, min(D) AS First_Date, max(D) AS Last_Date, count(*)::BIGINT AS Run_Dates,
       arg_min(sh, D) AS First_Shares, arg_max(sh, D) AS Last_Shares, max(sh) AS Max_Shares,
       min(D) <> any_value(b) AS Start_Known, max(D) = (SELECT max(D) FROM run_dates) AS Is_Open
FROM islands JOIN begun USING (ETF_Ticker) GROUP BY ETF_Ticker, Holding_Ticker, g"""

ACTIVE_TRADES_SQL = f"""WITH {_DAILY},
funds AS (SELECT DISTINCT i, ETF_Ticker FROM pos),
both_days AS (SELECT t.i, t.ETF_Ticker FROM funds t JOIN funds p ON p.i = t.i - 1 AND p.ETF_Ticker = t.ETF_Ticker),
names AS (SELECT i, ETF_Ticker, Holding_Ticker FROM pos UNION SELECT i + 1, ETF_Ticker, Holding_Ticker FROM pos),
rows_ AS (
  SELECT n.*, coalesce(t.sh, 0) AS s1, coalesce(p.sh, 0) AS s0, t.sh / p.sh AS ratio
  FROM names n JOIN both_days USING (i, ETF_Ticker)
  LEFT JOIN pos t ON t.i = n.i AND t.ETF_Ticker = n.ETF_Ticker AND t.Holding_Ticker = n.Holding_Ticker
  LEFT JOIN pos p ON p.i = n.i - 1 AND p.ETF_Ticker = n.ETF_Ticker AND p.Holding_Ticker = n.Holding_Ticker
),
f AS (SELECT i, ETF_Ticker, coalesce(median(ratio), 1) AS f FROM rows_ GROUP BY ALL),
out_ AS (SELECT c.D AS Snapshot_Date, b.D AS Prev_Date, ETF_Ticker, Holding_Ticker, s1 AS Shares_Today, s0 AS Shares_Prev,
                f AS Flow_Factor, round_even(s0 * (f - 1), 4) AS Flow_Shares, round_even(s1 - s0 * f, 4) AS Active_Shares
         FROM rows_ r JOIN f USING (i, ETF_Ticker) JOIN cal c ON c.i = r.i JOIN cal b ON b.i = r.i - 1)
SELECT * FROM out_ WHERE Flow_Shares <> 0 OR Active_Shares <> 0"""

ACCUMULATION_STREAKS_SQL = f"""WITH {_DAILY}, {BARS_CTE}, {PRICE_DATE_CTE},
totals AS (SELECT i, Holding_Ticker, CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS t
           FROM snap s JOIN cal c ON c.D = s.Snapshot_Date WHERE {_EQUITY} GROUP BY ALL),
grid AS (SELECT c.i, x.Holding_Ticker, coalesce(t.t, 0) AS t
         FROM cal c CROSS JOIN (SELECT DISTINCT Holding_Ticker FROM totals) x
         LEFT JOIN totals t ON t.i = c.i AND t.Holding_Ticker = x.Holding_Ticker),
steps AS (SELECT *, lag(t) OVER (PARTITION BY Holding_Ticker ORDER BY i) AS p FROM grid),
signs AS (SELECT *, sign(round_even(t - p, 4)) AS s FROM steps WHERE p IS NOT NULL),
islands AS (SELECT *, i - row_number() OVER (PARTITION BY Holding_Ticker, s ORDER BY i) AS g FROM signs WHERE s <> 0),
streaks AS (SELECT Holding_Ticker, s, min(i) - 1 AS a, max(i) AS z, count(*) AS n, arg_max(t, i) - arg_min(p, i) AS net
            FROM islands GROUP BY Holding_Ticker, s, g),
px AS (SELECT Snapshot_Date, Ticker, b.Price AS Price FROM price_dates JOIN best_bars USING (Price_Date) WHERE b.Price > 0)
SELECT Holding_Ticker, ca.D AS Base_Date, cz.D AS End_Date, CASE WHEN s > 0 THEN 'up' ELSE 'down' END AS Direction,
       k.n::BIGINT AS Run_Dates, round_even(net, 4) AS Net_Shares, pz.Price / pa.Price - 1 AS Price_Change_Pct
FROM streaks k JOIN cal ca ON ca.i = a JOIN cal cz ON cz.i = z
LEFT JOIN px pa ON pa.Snapshot_Date = ca.D AND pa.Ticker = Holding_Ticker
LEFT JOIN px pz ON pz.Snapshot_Date = cz.D AND pz.Ticker = Holding_Ticker"""

FUND_OVERLAP_SQL = f"""WITH {SNAPSHOT_CTE},
w AS (SELECT ETF_Ticker, Holding_Ticker, sum(Weight_Percent) AS w FROM snap
      WHERE Snapshot_Date = (SELECT max(D) FROM run_dates) AND Weight_Percent > 0 AND isfinite(Weight_Percent) AND {_EQUITY}
      GROUP BY ALL),
n AS (SELECT *, w / sum(w) OVER (PARTITION BY ETF_Ticker) AS part FROM w)
SELECT a.ETF_Ticker AS Fund_A, b.ETF_Ticker AS Fund_B, count(*)::BIGINT AS Common_Securities, sum(least(a.part, b.part)) AS Overlap
FROM n a JOIN n b ON a.Holding_Ticker = b.Holding_Ticker AND a.ETF_Ticker < b.ETF_Ticker GROUP BY ALL"""
