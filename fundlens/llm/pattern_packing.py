"""Packing of pieces into sequences of fixed capacity by length patterns.

Only the histogram of piece lengths, at most one row per length, reaches the
driver.  There, patterns of two to four lengths that fill a sequence exactly
are enumerated, and a non-negative least-squares fit says how often each should
be used to match the histogram.  The counts are rounded down, and what is left
is packed best fit first, longest piece first, in bulk for equal lengths.  The
plan has a size that depends on the capacity, not on the number of pieces.

Each piece then finds its place from its length and its number among the pieces
of that length.  Those numbers come from counts per length and salt, so a length
that a third of all pieces share is numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.token_pieces import tokenize_pieces
from fundlens.session import checkpoint_root

SALTS = 64


@dataclass
class Plan:
    """Blocks of equal places: pieces [rank, next rank) of one length lie at ``offset`` of consecutive sequences."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def enumerate_patterns(lengths: np.ndarray, capacity: int, rng: np.random.Generator, each: int = 12) -> np.ndarray:
    """Patterns of up to four of the given lengths that sum to the capacity; zeros fill a row."""
    have = np.zeros(capacity + 1, dtype=bool)
    have[lengths] = True
    found = []
    for size in (2, 3, 4):
        drawn = rng.choice(lengths, (size - 2, each * (size > 2) or 1, len(lengths)))
        first = np.broadcast_to(lengths, drawn.shape[1:])
        last = capacity - first - drawn.sum(axis=0)
        fits = (last > 0) & have[np.maximum(last, 0)]
        rows = np.stack([first[fits], *(d[fits] for d in drawn), last[fits]], axis=1)
        found.append(np.pad(np.sort(rows, axis=1)[:, ::-1], ((0, 0), (0, 4 - size))))
    return np.unique(np.concatenate(found), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats x that bring the patterns' piece counts close to ``counts``.

    Accelerated projected gradient on the scaled least-squares problem; the
    pattern matrix is only used through its at most four entries per column.
    """
    weight = 1 / np.sqrt(np.maximum(counts, 1.0))
    weight[0] = 0
    spread = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts)) * weight
    gather = lambda r: (r * weight)[patterns].sum(axis=1)
    x = np.ones(len(patterns))
    for _ in range(30):
        x = gather(spread(x))
        largest = np.linalg.norm(x)
        x /= max(largest, 1e-300)
    x = np.zeros(len(patterns))
    ahead, t = x, 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - gather(spread(ahead) - counts * weight) / (1.05 * largest))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, x = new + (before - 1) / t * (new - x), new
    return x


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit-decreasing packing of a length histogram, all equal sequences at once."""
    room: dict[int, dict[tuple[int, ...], int]] = {capacity: {}}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for free in sorted(f for f in room if length <= f < capacity):
            for content in list(room[free]):
                if not left:
                    break
                each = min(free // length, left)
                used = min(room[free][content], left // each)
                left -= used * each
                _move(room, free, content, used, length, each)
        each = capacity // length
        for many, used in ((each, left // each), (left % each, 1)):
            if many and used and left:
                rest = capacity - many * length
                new = (length,) * many
                room.setdefault(rest, {})[new] = room.get(rest, {}).get(new, 0) + used
    return [(content, times) for group in room.values() for content, times in group.items()]


def _move(room: dict, free: int, content: tuple[int, ...], used: int, length: int, each: int) -> None:
    room[free][content] -= used
    if not room[free][content]:
        del room[free][content]
    target = room.setdefault(free - each * length, {})
    new = content + (length,) * each
    target[new] = target.get(new, 0) + used


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """Places for ``counts[n]`` pieces of each length n up to the capacity."""
    left = counts.astype(np.int64).copy()
    uses: list[tuple[tuple[int, ...], int]] = []
    lengths = np.flatnonzero(left[:capacity])
    if len(lengths):
        patterns = enumerate_patterns(lengths, capacity, np.random.default_rng(0))
        repeats = np.floor(fit_repeats(patterns, counts[:capacity].astype(float))).astype(np.int64) if len(patterns) else []
        for at in np.argsort(-np.asarray(repeats), kind="stable").tolist():
            own, times = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            many = int(min(repeats[at], (left[own] // times).min()))
            if many > 0:
                left[own] -= many * times
                uses.append((tuple(patterns[at][patterns[at] > 0].tolist()), many))
    uses += best_fit(left, capacity)
    rank, sequence, rows = np.zeros(capacity + 1, dtype=np.int64), 0, []
    for content, times in uses:
        offset = 0
        for length in content:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Plan(*table.T)


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to rows with ``doc_id``, ``piece`` and ``length`` (1 to capacity).

    The rows are stored once in the checkpoint folder, since they are counted
    before they are placed.  An empty table stays empty.
    """
    checkpoint_root(pieces.sparkSession)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS))).checkpoint()
    groups = salted.groupBy("length", "_salt").count().toPandas().sort_values(["length", "_salt"])
    counts = np.bincount(groups["length"].astype(int), groups["count"], capacity + 1).astype(np.int64)
    if len(counts) > capacity + 1:
        raise ValueError(f"a piece is longer than {capacity}")
    before = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    before[groups["length"].astype(int), groups["_salt"].astype(int)] = (groups.groupby("length")["count"].cumsum() - groups["count"]).astype(int)
    known = pieces.sparkSession.sparkContext.broadcast((plan_packing(counts, capacity), before))
    numbered = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")))

    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, before = known.value
        blocks = (plan.length << 44) + plan.rank
        for part in batches:
            length, salt, rank = (np.asarray(part.column(c), dtype=np.int64) for c in ("length", "_salt", "_rank"))
            rank = before[length, salt] + rank - 1
            at = np.searchsorted(blocks, (length << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*part.select(columns).columns, pa.array(plan.sequence[at] + rank - plan.rank[at]), pa.array(plan.offset[at])],
                [*columns, "sequence_id", "offset"])

    return numbered.mapInArrow(run, T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize documents and place their pieces into training sequences."""
    return assign_sequences(tokenize_pieces(docs, tokenizer_path, capacity), capacity)
