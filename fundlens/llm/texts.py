"""Vectorised access to the text column of an Arrow batch.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are handled as one UTF-8 buffer with
offsets, so numpy works on all rows of a slice at once; slices bound the
memory that one step needs, whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def other_columns(docs: DataFrame, *used: str) -> Column:
    """The columns an operator does not touch, as one struct, so that no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return (F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))).alias("rest")


def put_text_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Moves ``text`` into ``rest``, to its place among the columns of ``docs``.

    A step in Python that needs the text and returns it so gets and gives it once.
    """
    text = F.col("text").cast(docs.schema["text"].dataType).alias("text")
    columns = [text if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns if c != "doc_id"]
    return found.withColumn("rest", F.struct(*columns)).drop("text")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each; a null is an empty text."""
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        _, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of words before each text (and after the last).

    ``gap`` marks the byte values that lie between words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~gap[data]
    joined = inside[1:] & inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    joined[cuts - 1] = False
    start, end = inside.copy(), inside
    start[1:] &= ~joined
    end[:-1] &= ~joined
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        table = np.full(max(size, _BLOCK + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = have = np.cumprod(table, dtype=np.uint64)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of values[start:end]; starts and ends both ascend.

    Bytes or 64-bit values; equal spans get equal fingerprints wherever they lie.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        part = values[low:int(ends[stop - 1])]
        part = _BYTE_VALUES[part] if part.dtype == np.uint8 else part
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _power_table(_BASE, len(part) + 1)[:len(part)], out=sums[1:])
        a, b = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = (sums[b] - sums[a]) * _power_table(_INVERSE, len(part) + 1)[a]
        at = stop
    return mix(out)


def windows_within(first: np.ndarray, size: int) -> np.ndarray:
    """Marks each place where ``size`` consecutive items of one text start."""
    edge = np.zeros(int(first[-1]) + 1, dtype=np.int64)
    fits = np.diff(first) >= size
    edge[first[:-1][fits]] += 1
    edge[first[1:][fits] - size + 1] -= 1
    return np.cumsum(edge[:-1]) > 0


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of half-open spans per owner; spans that touch become one."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    group = np.cumsum(np.r_[True, owner[1:] != owner[:-1]])
    wide = group.astype(np.int64) << np.int64(40)
    reach = np.maximum.accumulate(end + wide)
    new = np.r_[True, start[1:] + wide[1:] > reach[:-1]]
    at = np.flatnonzero(new)
    return owner[at], start[at], np.maximum.reduceat(end, at)


def span_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, start and end of every span in a column of span lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(pa.compute.list_value_length(column).fill_null(0))
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), lengths),
            np.asarray(flat.field(0), dtype=np.int64), np.asarray(flat.field(1), dtype=np.int64))
