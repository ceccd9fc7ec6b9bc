"""Invariants that tie the reports together, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlens.operators import changes, prices, snapshot
from fundlens.plans import queries as q


def test_previous_plus_delta_is_today(spark, root):
    bad = q.position_delta(spark, root).filter(
        F.abs(F.col("Shares_Prev") + F.col("Delta_Shares") - F.col("Shares_Today")) > 1e-4)
    assert bad.count() == 0


def test_repartitioning_changes_nothing(spark, root):
    lots = q._lots(spark, root)
    d, p = snapshot.require_two_dates(lots)
    a = changes.position_delta(snapshot.snapshot(lots, [d]), snapshot.snapshot(lots, [p]))
    shuffled = lots.repartition(7, "source_path")
    b = changes.position_delta(snapshot.snapshot(shuffled, [d]),
                               snapshot.snapshot(shuffled, [p]))
    assert sorted(a.collect()) == sorted(b.collect())


def test_enrich_twice_gives_same_rows(spark, root):
    bars = q._bars(spark, root)
    d, _ = snapshot.require_two_dates(q._lots(spark, root))
    once = prices.enrich_prices(q._snap(spark, root, [d]), bars)
    twice = prices.enrich_prices(once, bars)
    cols = prices.ENRICHED_COLUMNS
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())
