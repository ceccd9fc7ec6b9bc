"""Readers for the stored input tables.

Each table is one Parquet dataset under a root folder, named after the
table.  Reads stay lazy so that Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fund_files", "holding_lots", "fund_reports", "price_responses",
    "security_history", "manifest_lines", "fetched_pages", "fetch_responses",
    "fetch_attempts",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name from a root folder."""
    return spark.read.parquet(table_path(root, name))
