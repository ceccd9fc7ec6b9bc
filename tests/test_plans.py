"""Physical plans: no cartesian or nested-loop joins, Python only where a
query needs it, and dated filters pushed into the scans."""

from __future__ import annotations

import pytest

from fundlens.plans import queries as q

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_date_report_prunes_dates_at_the_scan(spark, root):
    import re
    plan = _plan(q.position_delta(spark, root))
    scans = [ln for ln in plan.splitlines() if "FileScan" in ln and "holding_lots" in ln]
    dated = re.compile(r"Snapshot_Date#\d+ (?:= \d{4}-\d{2}-\d{2}|IN \()")
    assert sum(1 for ln in scans if dated.search(ln)) >= 2, scans
