"""Shared fixtures: a local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest

from fundlens.session import build_session
from fundlens.sources.tables import TABLES, table_path


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("fundlens-tests", master="local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundlens-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def frames_equal(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Order-insensitive comparison with a float tolerance; returns (ok, message)."""
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        return False, f"columns {list(got.columns)} != {list(expected.columns)}"
    if len(got) != len(expected):
        return False, f"rows {len(got)} != {len(expected)}"
    cols = list(got.columns)

    def key_rows(df):
        rows = [tuple(_norm(v) for v in r) for r in df.astype(object).where(df.notna(), None)
                .itertuples(index=False, name=None)]
        return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, float)
                                                 else f"{x:.6e}") for x in r))

    a, b = key_rows(got), key_rows(expected)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {c}: {x} != {y}\n{ra}\n{rb}"
            elif isinstance(y, float) and isinstance(x, (int,)) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {c}: {x} != {y}"
            elif x != y:
                return False, f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{rb}"
    return True, ""
