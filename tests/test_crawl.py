"""Download-planning and link rules on small hand-made rows.

URLs, page HTML and response previews below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.functions.expressions import safe_name


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")) \
        .first().y


@pytest.mark.parametrize("raw,expected", [
    ("  a<b>c  ", "a_b_c"), ("CON", "CON_ETF"), ("aux", "aux_ETF"), ("name...", "name"),
    ("", "holdings"), ("x" * 130, "x" * 120), ("a   b\tc", "a b_c"),
])
def test_safe_name(spark, raw, expected):
    assert one(spark, safe_name, raw) == expected
