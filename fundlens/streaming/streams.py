"""Structured Streaming versions of the batch jobs.

* ``run_bars_stream``: stored market-data responses landing as files are
  parsed into bars with the same stateless transformation as the batch job
  and appended to a Parquet sink partitioned by ``Price_Date``.  The file
  sink and the checkpoint together give exactly-once output.
* ``run_clean_stream`` and ``run_history_stream`` need grouping and joins per
  micro-batch, so they use ``foreachBatch``.  Each batch writes its output
  under a folder unique to the attempt and then records a commit marker;
  readers see committed attempts only, so a batch replayed after a restart
  never shows twice.

All three run with ``trigger(availableNow=True)``: they consume what has
landed and stop, and a later run resumes from the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.operators import prices, snapshot
from fundlens.plans import jobs
from fundlens.plans.cleaning import LOT_COLUMNS, plan_clean


def _await(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")


# ----------------------------------------------------------------- bars

def run_bars_stream(spark: SparkSession, landing: str, schema: StructType, sink: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Parse newly landed response files into the bars table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bars = prices.load_prices(reader.parquet(landing))
    q = (bars.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).partitionBy("Price_Date")
         .trigger(availableNow=True).queryName("bars").start(sink))
    _await(q)


# ---------------------------------------------------- committed batches

def _write_committed(df: DataFrame, root: str, batch_id: int, name: str, *by: str) -> None:
    attempt = "a" + uuid.uuid4().hex
    df.write.partitionBy(*by).parquet(f"{root}/{name}/batch={batch_id}/attempt={attempt}")
    marker = df.sparkSession.createDataFrame(
        [(int(batch_id), attempt)], "batch long, attempt string")
    marker.write.mode("append").parquet(f"{root}/_commits/{name}")


def read_committed(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Rows of committed attempts; one attempt per batch (the first marker)."""
    marks = spark.read.parquet(f"{root}/_commits/{name}")
    chosen = marks.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(f"{root}/{name}")
    return rows.join(chosen, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


# ------------------------------------------------------------- cleaning

def run_clean_stream(spark: SparkSession, landing: str, schema: StructType, out: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Clean provider files as they land; lots and freshness rows per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = plan_clean(batch, persist=True)
        try:
            _write_committed(run.lots, out, batch_id, "lots")
            _write_committed(run.freshness, out, batch_id, "freshness")
        finally:
            run.unpersist()

    q = (files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).queryName("clean").start())
    _await(q)


def cleaned_lots(spark: SparkSession, out: str) -> DataFrame:
    return read_committed(spark, out, "lots").select(LOT_COLUMNS)


# -------------------------------------------------------------- history

def run_history_stream(spark: SparkSession, landing: str, schema: StructType,
                       responses: DataFrame, stored_history: DataFrame, history_path: str,
                       out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Keep the per-security history current as holdings loads land.

    ``history_path`` must start as a copy of ``stored_history`` (see
    ``fundlens.plans.jobs.import_history``).  Each batch stores its lots by run
    date, and its loads (fund, date and time) in a small table of their own.
    From all loads so far follows which run dates the batch can change: the load
    dates themselves and the later run dates whose snapshot carries those loads
    forward.  Only the lots that serve these dates are read again.  Each date is
    rebuilt from the stored history of that date merged by key with the fresh
    totals, and emptied if nothing is left of it, so the result never depends on
    what earlier batches wrote, and a replayed batch gives the same table.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    loads = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = batch.select("ETF_Ticker", "Snapshot_Date", "loaded_at").distinct()
        if own.isEmpty():
            return
        _write_committed(batch, out, batch_id, "lots", "Snapshot_Date")
        _write_committed(own, out, batch_id, "loads")
        sources = snapshot.fund_sources(read_committed(spark, out, "loads"))
        keys = own.select("ETF_Ticker", F.col("Snapshot_Date").alias("Source_Date")).distinct()
        affected = sources.join(keys, ["ETF_Ticker", "Source_Date"], "left_semi")
        dates = [r[0] for r in affected.select("Snapshot_Date").distinct().collect()]
        rows = jobs.history_rollup(read_committed(spark, out, "lots", schema), responses, dates,
                                   sources.filter(F.col("Snapshot_Date").isin(dates)))
        stage = f"{out}/_stage/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        jobs.upsert_stored_history(spark, history_path, rows, stage, touched=dates, base=stored_history)

    q = (loads.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).queryName("history").start())
    _await(q)
