"""Table and report writers.

Dated tables are Parquet partitioned by their date column and written with
dynamic partition overwrite, so a rerun replaces exactly the dates it
carries.  Reports are ordered CSV files under a fixed name; one that may outgrow a
task is a folder of parts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.session import checkpoint_root, ensure_partition_overwrite, scratch_path


def write_dated(df: DataFrame, path: str, date_col: str) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing only its dates.

    Rows are gathered by date before the write, and a date with much data is
    split over several tasks and files.
    """
    ensure_partition_overwrite(df.sparkSession)
    (df.hint("rebalance", date_col).write.mode("overwrite")
     .partitionBy(date_col).parquet(path))


def replace_dates(df: DataFrame, path: str, date_col: str, dates: list) -> None:
    """Write the rows of the given dates; dates that now have none are emptied.

    ``df`` must not read ``path``.
    """
    write_dated(df, path, date_col)
    stored = df.sparkSession.read.parquet(path)
    gone = stored.filter(F.col(date_col).isin(dates)).select(date_col).distinct().join(
        df.select(date_col).distinct(), date_col, "left_anti")
    for (day,) in gone.collect():
        df.drop(date_col).limit(0).write.mode("overwrite").parquet(f"{path}/{date_col}={day}")


def write_snapshot(df: DataFrame, path: str, date_col: str = "Snapshot_Date",
                   dates=None) -> DataFrame:
    """Store dated rows and return the row count of each written date.

    ``dates`` are the dates the rows carry when the caller knows them (for
    example the run-date calendar); otherwise they are found from ``df``
    first.  Either way they are fixed before the write, so the result never
    re-evaluates an input that was overwritten.
    """
    if dates is None:
        dates = [r[0] for r in df.select(date_col).distinct().collect()]
    write_dated(df, path, date_col)
    t = df.sparkSession.read.parquet(path)
    return (t.filter(F.col(date_col).isin(list(dates))).groupBy(date_col)
            .agg(F.count(F.lit(1)).alias("Rows")))


def export_csv_parts(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ordered rows as a folder ``folder/file_name`` of CSV files.

    For reports too large for one task.  The parts' names follow the order of the
    rows, and each part has a header.
    """
    target = f"{folder.rstrip('/')}/{file_name}"
    _csv_writer(df).option("header", True).mode("overwrite").csv(target)
    return target


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return (df.write.option("escape", '"').option("encoding", "UTF-8")
            .option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("lineSep", "\n"))


def export_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ordered rows as one UTF-8 CSV file ``folder/file_name``.

    The rows are sorted and written in parallel.  One task then reads the lines of
    all parts in order, with a sort that spills to disk, and writes them as one file,
    which takes its final name when it is complete.  A report of the same name is
    replaced.
    """
    spark = df.sparkSession
    parts = scratch_path(spark, "export")
    _csv_writer(df).option("header", False).csv(parts)
    lines = spark.read.schema("value string").option("lineSep", "\n").text(parts).select(
        "value", F.col("_metadata.file_name").alias("part"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"))
    header = spark.createDataFrame([(",".join(df.columns), "", 0, 0)], lines.schema)
    stage = f"{folder.rstrip('/')}/_{file_name}-{uuid.uuid4().hex}"
    (header.union(lines).coalesce(1).sortWithinPartitions("part", "split", "place").select("value")
     .write.option("lineSep", "\n").text(stage))

    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = fs.Path(stage), fs.Path(f"{folder.rstrip('/')}/{file_name}")
    store = source.getFileSystem(conf)
    written = next(f.getPath() for f in store.listStatus(source) if f.getPath().getName().startswith("part-"))
    rename = getattr(fs, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    place = fs.FileContext.getFileContext(store.getUri(), conf)
    place.rename(store.makeQualified(written), store.makeQualified(target), replace)
    store.delete(source, True)
    return target.toString()


def read_lines(spark: SparkSession, path: str, file_name: str | None = None) -> DataFrame:
    """Lines of a text file with 0-based line numbers, in file order.

    The file is read in splits, whose line counts give the number of each one's
    first line.  The lines are stored once in the checkpoint folder, so that
    counting and numbering see the same splits.
    """
    checkpoint_root(spark)
    name = file_name or path.rstrip("/").split("/")[-1]
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"))
             .checkpoint())
    splits = lines.groupBy("split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = F.coalesce(F.sum("lines").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = lines.join(F.broadcast(splits.select("split", (before - F.col("first")).alias("shift"))), "split")
    return numbered.select(F.lit(name).alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), "text")
