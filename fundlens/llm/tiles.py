"""Comparing the members of groups pair by pair without one task per group.

A group is dealt into blocks of bounded size, and each pair of blocks meets in a
tile of its own.  A member is copied once per block of its group, so a large
group spreads over many tasks and no pair of rows is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def tiles_of(group: str, member: str, members: str, size: int) -> Column:
    """The tiles in which a row meets the others of its group, as (tile, side) pairs.

    ``members`` counts the rows of the group; blocks hold about ``size`` rows.
    Rows of side 0 and side 1 are to be compared with each other; in a tile
    whose rows all have side 2, all rows are.
    """
    blocks = F.ceil(F.col(members) / size).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)).alias("tile"),
        F.when(own == other, 2).when(own < other, 0).otherwise(1).alias("side")))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a key; the input is sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            keys = part.column(key).to_numpy()
            changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
                changes = np.r_[0, changes]
            if len(changes):
                cut = int(changes[-1])
                if waiting or cut:
                    yield pa.Table.from_batches([*waiting, part.slice(0, cut)])
                waiting, part = [], part.slice(cut)
            waiting.append(part)
    if waiting:
        yield pa.Table.from_batches(waiting)


def tile_pairs(tile: np.ndarray, side: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare, at most about ``most`` at once; rows are sorted by tile."""
    edge = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
    last = np.repeat(edge[1:], np.diff(edge))
    row = np.arange(len(tile))
    total = np.cumsum(last - row - 1)
    at = 0
    while at < len(tile):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, side="right")))
        many = (last - row - 1)[at:stop]
        a = np.repeat(row[at:stop], many)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
        meet = (side[a] == 2) | (side[a] != side[b])
        yield a[meet], b[meet]
        at = stop
