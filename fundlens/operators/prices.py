"""Daily bars from stored market-data responses, and snapshot revaluation.

Response bodies are parsed with a declared schema (never inferred): the bar
objects carry both ``T`` (ticker) and ``t`` (timestamp), and only the fields
that are used are declared.  A market date is chosen once per run date for
the whole market (newest date with any bar from D back four calendar days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField,
                               StructType)

from fundlens.functions.expressions import exact_sum, is_finite_positive
from fundlens.operators.snapshot import SNAPSHOT_CTE

BAR_FIELDS = [("T", "Ticker", StringType()), ("c", "Price", DoubleType()),
              ("o", "Open", DoubleType()), ("h", "High", DoubleType()),
              ("l", "Low", DoubleType()), ("v", "Volume", DoubleType()),
              ("vw", "VWAP", DoubleType())]

BODY_SCHEMA = StructType([
    StructField("results", ArrayType(StructType(
        [StructField(src, typ) for src, _, typ in BAR_FIELDS])))
])

PRICE_COLUMNS = ["Price", "Open", "High", "Low", "Volume", "VWAP"]


def load_prices(responses: DataFrame) -> DataFrame:
    """One row per bar of every status-200 JSON body with results.

    The body is read as the only element of an array, which fails when text
    follows the JSON value.
    """
    parsed = (responses.filter(F.col("status") == 200)
              .select("response_id", "Price_Date", "requested_at",
                      F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ArrayType(BODY_SCHEMA),
                                  {"mode": "PERMISSIVE"}).alias("all"))
              .filter(F.size("all") == 1).withColumn("j", F.get("all", F.lit(0))))
    bars = parsed.select("response_id", "Price_Date", "requested_at",
                         F.explode("j.results").alias("b"))
    return bars.select("response_id", "Price_Date", "requested_at",
                       *[F.col(f"b.{src}").alias(dst) for src, dst, _ in BAR_FIELDS])


def best_bars(bars: DataFrame) -> DataFrame:
    """One bar per market date and ticker: latest request, then largest id."""
    agg = (bars.groupBy("Price_Date", "Ticker")
           .agg(F.max_by(F.struct(*PRICE_COLUMNS),
                         F.struct("requested_at", "response_id")).alias("b")))
    return agg.select("Price_Date", "Ticker",
                      *[F.col(f"b.{c}").alias(c) for c in PRICE_COLUMNS])


def market_date_map(bars: DataFrame, lookback: int = 4) -> DataFrame:
    """For every day D within ``lookback`` days after some bar date: the
    newest bar date in [D - lookback, D] (one date for the whole market).

    Built from the distinct bar dates alone (one row per market day), so it
    never needs the snapshot it will be joined to.
    """
    bar_dates = bars.select(F.col("Price_Date").alias("b")).distinct()
    served = bar_dates.select(
        "b", F.explode(F.sequence(F.lit(0), F.lit(lookback))).alias("k"))
    served = served.select(F.date_add("b", F.col("k")).alias("Snapshot_Date"), "b")
    return served.groupBy("Snapshot_Date").agg(F.max("b").alias("Price_Date"))


def resolve_price_date(run_dates: DataFrame, bars: DataFrame,
                       lookback: int = 4) -> DataFrame:
    """Per run date: the newest date from D-lookback to D that has any bar."""
    mapping = F.broadcast(market_date_map(bars, lookback))
    return run_dates.select("Snapshot_Date").distinct().join(mapping, "Snapshot_Date", "left")


def run_date_prices(run_dates: DataFrame, bars: DataFrame, lookback: int = 4) -> DataFrame:
    """Every ticker's positive price on each run date, held by a fund or not."""
    dates = F.broadcast(resolve_price_date(run_dates, bars, lookback))
    return (best_bars(bars).filter(is_finite_positive("Price")).join(dates, "Price_Date")
            .select("Snapshot_Date", F.col("Ticker").alias("Holding_Ticker"), "Price"))


def enrich_prices(snap: DataFrame, bars: DataFrame, lookback: int = 4) -> DataFrame:
    """Attach the run's daily bar to every lot and revalue it.

    ``Reported_Market_Value`` keeps the provider's figure; ``Market_Value``
    becomes Shares * Price, NULL when the ticker has no bar.  When no market
    date is found, prices stay NULL and the reported value is kept.  Running
    it on its own output replaces the price columns instead of adding more.
    """
    if "Reported_Market_Value" in snap.columns:
        snap = snap.withColumn("Market_Value", F.col("Reported_Market_Value"))
    snap = snap.drop("Reported_Market_Value", "Price_Date", *PRICE_COLUMNS)
    # One row per market day: bounded by the calendar.
    dates = F.broadcast(market_date_map(bars, lookback))
    with_date = snap.join(dates, "Snapshot_Date", "left")
    chosen = best_bars(bars).withColumnRenamed("Ticker", "Holding_Ticker")
    priced = with_date.join(chosen, ["Price_Date", "Holding_Ticker"], "left")
    return (priced
            .withColumn("Reported_Market_Value", F.col("Market_Value"))
            .withColumn("Market_Value",
                        F.when(F.col("Price_Date").isNull(), F.col("Market_Value"))
                        .otherwise(F.col("Shares") * F.col("Price"))))


ENRICHED_COLUMNS = ["Snapshot_Date", "Price_Date", "ETF_Ticker", "Holding_Ticker",
                    "source_path", "line_no", "Shares", "Market_Value",
                    "Reported_Market_Value"] + PRICE_COLUMNS


def daily_security_totals(enriched: DataFrame) -> DataFrame:
    """Per run date and security: summed shares and that day's bar."""
    agg = (enriched.groupBy("Snapshot_Date", "Holding_Ticker")
           .agg(exact_sum("Shares").alias("Total_Market_Shares"),
                *[F.max(c).alias(c) for c in PRICE_COLUMNS]))
    return agg.select(F.col("Snapshot_Date").alias("Record_Date"), "Holding_Ticker",
                      "Total_Market_Shares", *PRICE_COLUMNS)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the price queries.

BARS_CTE = """
bars AS (
  SELECT r.response_id, r.Price_Date, r.requested_at,
         b->>'T' AS Ticker, CAST(b->>'c' AS DOUBLE) AS Price, CAST(b->>'o' AS DOUBLE) AS Open,
         CAST(b->>'h' AS DOUBLE) AS High, CAST(b->>'l' AS DOUBLE) AS Low,
         CAST(b->>'v' AS DOUBLE) AS Volume, CAST(b->>'vw' AS DOUBLE) AS VWAP
  FROM price_responses r,
       unnest(CAST(json_extract(try_cast(r.body AS JSON), '$.results') AS JSON[])) AS t(b)
  WHERE r.status = 200
),
best_bars AS (
  SELECT Price_Date, Ticker,
         arg_max({'Price': Price, 'Open': Open, 'High': High, 'Low': Low, 'Volume': Volume,
                  'VWAP': VWAP}, (requested_at, response_id)) AS b
  FROM bars GROUP BY ALL
)"""

LOADED_BARS_SQL = f"WITH {BARS_CTE}\nSELECT * FROM bars"

PRICE_DATE_CTE = """
price_dates AS (
  SELECT d.Snapshot_Date,
         (SELECT max(b.Price_Date) FROM (SELECT DISTINCT Price_Date FROM bars) b
          WHERE b.Price_Date BETWEEN d.Snapshot_Date - 4 AND d.Snapshot_Date) AS Price_Date
  FROM (SELECT DISTINCT Snapshot_Date FROM holding_lots) d
)"""

RESOLVED_PRICE_DATES_SQL = f"WITH {BARS_CTE}, {PRICE_DATE_CTE}\nSELECT * FROM price_dates"


ENRICHED_CTE = f"""{SNAPSHOT_CTE}, {BARS_CTE}, {PRICE_DATE_CTE},
priced AS (
  SELECT s.*, p.Price_Date, bb.b.Price AS Price, bb.b.Open AS Open, bb.b.High AS High,
         bb.b.Low AS Low, bb.b.Volume AS Volume, bb.b.VWAP AS VWAP
  FROM snap s JOIN price_dates p USING (Snapshot_Date)
  LEFT JOIN best_bars bb ON bb.Price_Date = p.Price_Date AND bb.Ticker = s.Holding_Ticker
),
enriched AS (
  SELECT Snapshot_Date, Price_Date, ETF_Ticker, Holding_Ticker, Holding_Name, Weight_Percent,
         source_path, line_no, Shares,
         CASE WHEN Price_Date IS NULL THEN Market_Value ELSE Shares * Price END AS Market_Value,
         Market_Value AS Reported_Market_Value, Price, Open, High, Low, Volume, VWAP
  FROM priced
)"""

ENRICHED_SNAPSHOT_SQL = f"""WITH {ENRICHED_CTE}
SELECT Snapshot_Date, Price_Date, ETF_Ticker, Holding_Ticker, source_path, line_no, Shares,
       Market_Value, Reported_Market_Value, Price, Open, High, Low, Volume, VWAP
FROM enriched"""

DAILY_TOTALS_SQL = f"""WITH {ENRICHED_CTE}
SELECT Snapshot_Date AS Record_Date, Holding_Ticker,
       CAST(sum(CAST(Shares AS DECIMAL(38,10))) AS DOUBLE) AS Total_Market_Shares,
       max(Price) AS Price, max(Open) AS Open, max(High) AS High, max(Low) AS Low,
       max(Volume) AS Volume, max(VWAP) AS VWAP
FROM enriched GROUP BY ALL"""
