"""Checks of stored data: loads against their reports, prices, names and signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import is_finite_positive, normalize_ticker, strip_ws
from fundlens.operators.changes import SIGNALS_ALL_DAYS_SQL
from fundlens.operators.prices import BARS_CTE, ENRICHED_CTE, PRICE_DATE_CTE, run_date_prices
from fundlens.operators.snapshot import _WS_CLASS, SNAPSHOT_CTE, date_index


def audit_loads(lots: DataFrame, reports: DataFrame) -> DataFrame:
    """Per fund and date: rows reported against rows stored, and securities lost or gained.

    A security is kept if the last load that held it before is the fund's previous
    load.  What the previous load held besides is lost, what this one holds besides
    is new, so each load is read once and lots are only sorted, never held in memory.
    """
    day = ["ETF_Ticker", "Run_Date"]
    by_date = Window.partitionBy("ETF_Ticker").orderBy("Run_Date")
    loads = lots.groupBy("ETF_Ticker", F.col("Snapshot_Date").alias("Run_Date")).agg(F.max("loaded_at").alias("loaded_at"))
    loads = loads.withColumn("previous", F.lag("Run_Date").over(by_date))
    lines = F.collect_set(F.struct("source_path", "line_no"))  # copies count once
    held = (lots.select("ETF_Ticker", F.col("Snapshot_Date").alias("Run_Date"), "loaded_at", "source_path", "line_no",
                        normalize_ticker("Holding_Ticker").alias("ticker"))
            .join(loads, [*day, "loaded_at"]).repartition("ETF_Ticker", "ticker")
            .groupBy(*day, "previous", "ticker").agg(F.size(lines).alias("rows")))
    before = F.lag("Run_Date").over(Window.partitionBy("ETF_Ticker", "ticker").orderBy("Run_Date"))
    stored = (held.withColumn("kept", before == F.col("previous")).groupBy(*day, "previous")
              .agg(F.sum("rows").alias("Stored_Rows"), F.count(F.lit(1)).alias("held"), F.count_if("kept").alias("kept")))
    stored = stored.select(*day, "Stored_Rows", F.col("previous").isNotNull().alias("earlier"),
                           (F.lag("held").over(by_date) - F.col("kept")).alias("lost"), (F.col("held") - F.col("kept")).alias("new"))
    last = F.max_by(F.struct("Status", "Row_Count"), F.struct("loaded_at", "Row_Count", "Status"))
    claimed = reports.groupBy("ETF_Ticker", F.col("Report_Date").alias("Run_Date")).agg(last.alias("r"))
    claimed = claimed.select(*day, "r.Status", F.col("r.Row_Count").cast("long").alias("Reported_Rows"))
    out = stored.join(claimed, day, "full_outer").withColumn("Stored_Rows", F.coalesce("Stored_Rows", F.lit(0)).cast("long"))
    return out.select("Run_Date", "ETF_Ticker", "Status", "Reported_Rows", "Stored_Rows",
                      (F.col("Stored_Rows") - F.col("Reported_Rows")).alias("Row_Gap"),
                      F.when(F.col("earlier"), F.col("lost")).alias("Lost_Securities"),
                      F.when(F.col("earlier"), F.col("new")).alias("New_Securities"))


def price_cross_check(enriched: DataFrame) -> DataFrame:
    """The price that funds' own values imply against the market's, farthest apart first.

    Bars are joined by ticker alone, so a foreign security can carry another
    company's price; its ratio is then far from one.
    """
    priced = enriched.filter(is_finite_positive("Price") & is_finite_positive("Reported_Market_Value"))
    priced = priced.withColumn("implied", F.col("Reported_Market_Value") / F.col("Shares"))
    out = (priced.groupBy("Snapshot_Date", "Holding_Ticker")
           .agg(F.count_distinct("ETF_Ticker").alias("Funds"), F.median("implied").alias("Implied_Price"),
                F.max("Price").alias("Price"), F.min("implied").alias("low"), F.max("implied").alias("high")))
    price = F.col("Price")
    out = out.select("Snapshot_Date", "Holding_Ticker", "Funds", "Implied_Price", "Price",
                     (F.col("Implied_Price") / price).alias("Price_Ratio"), (F.col("low") / price).alias("Lowest_Ratio"),
                     (F.col("high") / price).alias("Highest_Ratio"))
    return out.orderBy("Snapshot_Date", F.abs(F.ln("Price_Ratio")).desc(), "Holding_Ticker")


def security_master(lots: DataFrame) -> DataFrame:
    """One row per security with the name that most funds use for it."""
    plain = F.upper(F.regexp_replace(strip_ws("Holding_Name"), r"(?U)[\s\x1c-\x1f]+", " "))
    uses = (lots.groupBy(normalize_ticker("Holding_Ticker").alias("Holding_Ticker"),
                         F.when(plain != "", plain).alias("name"), "ETF_Ticker")
            .agg(F.min("Snapshot_Date").alias("first"), F.max("Snapshot_Date").alias("last")))
    seen = uses.groupBy("Holding_Ticker").agg(F.count_distinct("ETF_Ticker").alias("Funds"),
                                              F.min("first").alias("First_Date"), F.max("last").alias("Last_Date"))
    names = (uses.filter("name is not null").groupBy("Holding_Ticker", "name")
             .agg(F.count(F.lit(1)).alias("funds"), F.max("last").alias("last")))
    best = F.struct(-F.col("funds"), -F.unix_date("last"), -F.length("name"), "name")
    agreed = names.groupBy("Holding_Ticker").agg(F.min_by("name", best).alias("Holding_Name"), F.count(F.lit(1)).alias("n"))
    return seen.join(agreed, "Holding_Ticker", "left").select(
        "Holding_Ticker", "Holding_Name", F.coalesce("n", F.lit(0)).cast("long").alias("Spellings"), "Funds", "First_Date", "Last_Date")


def signal_backtest(signals: DataFrame, snap: DataFrame, lots: DataFrame, bars: DataFrame,
                    horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """Average later return after each price/volume signal, against all held securities.

    Funds with the same signal in a security on a date share its return, so they
    are counted before returns are joined.
    """
    key = ["Snapshot_Date", "Holding_Ticker"]
    cal = F.broadcast(date_index(lots).select(F.col("Run_Date").alias("Snapshot_Date"), "idx"))
    price = run_date_prices(lots.select("Snapshot_Date"), bars).join(cal, "Snapshot_Date")
    start = price.withColumn("Horizon", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))
    later = price.select("Holding_Ticker", F.col("idx").alias("end"), F.col("Price").alias("later"))
    returns = (start.withColumn("end", F.col("idx") + F.col("Horizon")).join(later, ["Holding_Ticker", "end"])
               .select(*key, "Horizon", (F.col("later") / F.col("Price") - 1).alias("gain")))
    market = (snap.select(key).distinct().join(returns, key).groupBy("Snapshot_Date", "Horizon")
              .agg(F.avg("gain").alias("market")))
    cases = signals.groupBy(*key, "Flow_Signal").agg(F.count_distinct("ETF_Ticker").alias("n"))
    n = F.col("n")
    out = (cases.join(returns, key).join(F.broadcast(market), ["Snapshot_Date", "Horizon"])
           .groupBy("Flow_Signal", "Horizon")
           .agg(F.sum("n").alias("Cases"), F.sum(n * F.col("gain")).alias("gain"),
                F.sum(F.when(F.col("gain") > 0, n).otherwise(0)).alias("up"), F.sum(n * F.col("market")).alias("market")))
    return out.select("Flow_Signal", "Horizon", "Cases", (F.col("gain") / F.col("Cases")).alias("Avg_Return"),
                      (F.col("up") / F.col("Cases")).alias("Up_Share"), (F.col("market") / F.col("Cases")).alias("Avg_Market_Return"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): what the queries return.

def _plain_ticker(column: str) -> str:
    return f"upper(regexp_replace({column}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g'))"


AUDITED_LOADS_SQL = f"""WITH keys AS (
  SELECT ETF_Ticker AS f, Snapshot_Date AS d FROM holding_lots UNION SELECT ETF_Ticker, Report_Date FROM fund_reports
),
newest AS (SELECT * FROM holding_lots
           QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ETF_Ticker, Snapshot_Date)
               AND row_number() OVER (PARTITION BY source_path, line_no, loaded_at) = 1),
loads AS (SELECT ETF_Ticker AS f, Snapshot_Date AS d, count(*) AS n, list(DISTINCT {_plain_ticker('Holding_Ticker')}) AS t
          FROM newest GROUP BY ALL),
pairs AS (SELECT *, lag(t) OVER (PARTITION BY f ORDER BY d) AS p FROM loads),
claims AS (SELECT ETF_Ticker AS f, Report_Date AS d, Status, Row_Count FROM fund_reports
           QUALIFY row_number() OVER (PARTITION BY ETF_Ticker, Report_Date ORDER BY loaded_at DESC, Row_Count DESC, Status DESC) = 1)
SELECT k.d AS Run_Date, k.f AS ETF_Ticker, c.Status, c.Row_Count::BIGINT AS Reported_Rows, coalesce(n, 0)::BIGINT AS Stored_Rows,
       coalesce(n, 0)::BIGINT - c.Row_Count::BIGINT AS Row_Gap,
       len(p)::BIGINT - len(list_intersect(p, t))::BIGINT AS Lost_Securities,
       CASE WHEN p IS NOT NULL THEN len(t)::BIGINT - len(list_intersect(p, t))::BIGINT END AS New_Securities
FROM keys k LEFT JOIN pairs l ON l.f = k.f AND l.d = k.d LEFT JOIN claims c ON c.f = k.f AND c.d = k.d"""

PRICE_CROSS_CHECK_SQL = f"""WITH {ENRICHED_CTE}
SELECT Snapshot_Date, Holding_Ticker, count(DISTINCT ETF_Ticker)::BIGINT AS Funds, median(Reported_Market_Value / Shares) AS Implied_Price,
       max(Price) AS Price, median(Reported_Market_Value / Shares) / max(Price) AS Price_Ratio,
       min(Reported_Market_Value / Shares) / max(Price) AS Lowest_Ratio, max(Reported_Market_Value / Shares) / max(Price) AS Highest_Ratio
FROM enriched WHERE Price > 0 AND Reported_Market_Value > 0 AND isfinite(Reported_Market_Value) GROUP BY ALL"""

SECURITY_MASTER_SQL = f"""WITH plain AS (
  SELECT {_plain_ticker('Holding_Ticker')} AS t, ETF_Ticker, Snapshot_Date,
         nullif(upper(trim(regexp_replace(Holding_Name, '{_WS_CLASS}+', ' ', 'g'))), '') AS name
  FROM holding_lots
),
names AS (SELECT t, name, count(DISTINCT ETF_Ticker) AS n, max(Snapshot_Date) AS d FROM plain WHERE name IS NOT NULL GROUP BY ALL),
best AS (SELECT t, name, count(*) OVER (PARTITION BY t) AS spellings FROM names
         QUALIFY row_number() OVER (PARTITION BY t ORDER BY n DESC, d DESC, length(name) DESC, name) = 1)
SELECT p.t AS Holding_Ticker, any_value(b.name) AS Holding_Name, coalesce(any_value(spellings), 0)::BIGINT AS Spellings,
       count(DISTINCT ETF_Ticker)::BIGINT AS Funds, min(Snapshot_Date) AS First_Date, max(Snapshot_Date) AS Last_Date
FROM plain p LEFT JOIN best b ON b.t = p.t GROUP BY p.t"""

SIGNAL_BACKTEST_SQL = f"""WITH {SNAPSHOT_CTE}, {BARS_CTE}, {PRICE_DATE_CTE},
signals AS ({SIGNALS_ALL_DAYS_SQL}),
cases AS (SELECT DISTINCT Snapshot_Date, ETF_Ticker, Holding_Ticker, Flow_Signal FROM signals),
cal AS (SELECT D, row_number() OVER (ORDER BY D) AS i FROM run_dates),
px AS (SELECT c.i, c.D, Ticker, b.Price AS Price FROM price_dates p JOIN best_bars USING (Price_Date)
       JOIN cal c ON c.D = p.Snapshot_Date WHERE b.Price > 0),
ret AS (SELECT a.D, a.Ticker, h::INTEGER AS h, z.Price / a.Price - 1 AS r
        FROM px a CROSS JOIN (SELECT unnest([1, 5, 20]) AS h) JOIN px z ON z.i = a.i + h AND z.Ticker = a.Ticker),
market AS (SELECT D, h, avg(r) AS m FROM ret
           JOIN (SELECT DISTINCT Snapshot_Date, Holding_Ticker FROM snap) s ON s.Snapshot_Date = D AND s.Holding_Ticker = Ticker GROUP BY ALL)
SELECT Flow_Signal, h AS Horizon, count(*)::BIGINT AS Cases, avg(r) AS Avg_Return, avg((r > 0)::INTEGER) AS Up_Share, avg(m) AS Avg_Market_Return
FROM cases c JOIN ret ON ret.D = c.Snapshot_Date AND Ticker = Holding_Ticker JOIN market USING (D, h) GROUP BY ALL"""
