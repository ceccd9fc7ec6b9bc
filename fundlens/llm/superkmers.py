"""Minimiser partitioning of long windows.

Every window of a text is named by the smallest fingerprint among the short
grams inside it, its minimiser.  Equal windows have equal minimisers, so
windows can be compared bucket by bucket.  Consecutive windows that share one
minimiser occurrence (a "super-k-mer") travel together as one string, which is
about three times the text instead of one copy of the text per window.

Grams that a sample of the corpus shows to be frequent are ordered last.  A
line that many documents share therefore does not draw all of their windows
into one bucket; the result does not depend on the sample, only the balance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.texts import merge_spans, slices

PLACE_BITS = np.uint64(24)
_TABLE_BITS = np.uint64(22)
BUCKET_BYTES = 8 << 20
SAMPLE_DOCUMENTS = 20_000
FREQUENT_SHARE = 0.001
_COUNTED_BYTES = 4 << 20  # a gram counts where such a slice of texts holds it twice

RUN = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("size", "<i4"), ("repeated", "<i4")])
SPAN_SCHEMA = "doc_id long, start long, end long"
PACKED_SCHEMA = "bucket int, runs binary, texts binary, settled binary"


@dataclass
class Runs:
    """Super-k-mers of one slice: windows [start, stop) that share an anchor."""

    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    low, reach = values, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def anchored_runs(grams: np.ndarray, width: int, starts_here: np.ndarray, frequent: np.ndarray | None) -> Runs:
    """Cut the windows of ``width`` grams into runs with one minimiser occurrence each.

    ``grams`` are fingerprints; ``starts_here`` marks the windows that lie
    within one text.  The leftmost smallest gram wins, which depends on the
    window's content alone.
    """
    order = grams >> np.uint64(1)
    if frequent is not None:
        order |= frequent[(grams >> (np.uint64(64) - _TABLE_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    order = (order >> PLACE_BITS) << PLACE_BITS
    order |= np.arange(len(grams), dtype=np.uint64) & np.uint64((1 << int(PLACE_BITS)) - 1)
    low = sliding_minimum(order, width)
    fits = starts_here[:len(low)]
    if not len(low):
        return Runs(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    same = (low[1:] == low[:-1]) & fits[1:] & fits[:-1]
    start = np.flatnonzero(fits & np.r_[True, ~same])
    stop = np.flatnonzero(fits & np.r_[~same, True]) + 1
    return Runs(start, stop, low[start] >> PLACE_BITS)


def frequent_grams(docs: DataFrame, grams_of: Callable[[pa.RecordBatch], np.ndarray], width: int,
                   documents: int) -> np.ndarray | None:
    """A table that marks grams found in more than a thousandth of a sample of the documents.

    At most ``SAMPLE_DOCUMENTS`` documents are expected in the sample, and a
    document of average length adds a bounded number of grams, so the list that
    reaches the driver is bounded too.
    """
    if not documents:
        return None
    least = max(8, int(min(documents, SAMPLE_DOCUMENTS) * FREQUENT_SHARE))
    below = np.uint64(min(2**64 - 1, 2**64 * 16 // width))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_COUNTED_BYTES):
            grams = grams_of(part)
            found, times = np.unique(grams[grams < below], return_counts=True)
            many = times > 1
            yield pa.RecordBatch.from_arrays([pa.array((found[many] >> np.uint64(64 - int(_TABLE_BITS))).astype(np.int64)),
                                              pa.array(times[many].astype(np.int64))], ["gram", "times"])

    share = min(1.0, SAMPLE_DOCUMENTS / documents)
    sample = docs.sample(share, seed=7) if share < 1 else docs
    rows = (sample.mapInArrow(count, "gram long, times long").groupBy("gram")
            .agg(F.sum("times").alias("times")).filter(F.col("times") >= least).select("gram").collect())
    table = np.zeros(1 << int(_TABLE_BITS), dtype=bool)
    table[[r.gram for r in rows]] = True
    return table


def pack(runs: np.ndarray, pieces: list[bytes], buckets: int,
         settled: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its runs and their texts; spans already settled ride along evenly."""
    bucket = (runs["key"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, at = np.unique(bucket[order], return_index=True)
    if not len(used) and len(settled[0]):
        used, at = np.zeros(1, np.int64), np.zeros(1, np.int64)
    squeeze = zstandard.ZstdCompressor(level=3)
    spans = np.stack(merge_spans(*settled), axis=1).astype("<i8")
    shares = np.array_split(spans, max(1, len(used)))
    rows: dict[str, list] = {"bucket": [], "runs": [], "texts": [], "settled": []}
    for number, own, share in zip(used.tolist(), np.split(order, at[1:]), shares, strict=False):
        rows["bucket"].append(number)
        rows["runs"].append(squeeze.compress(runs[own].tobytes()))
        rows["texts"].append(squeeze.compress(b"".join([pieces[i] for i in own.tolist()])))
        rows["settled"].append(share.tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(rows["bucket"], pa.int32()), *(pa.array(rows[c], pa.binary()) for c in ("runs", "texts", "settled"))],
                                     ["bucket", "runs", "texts", "settled"])


def unpack(table: pa.Table) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Runs that share their minimiser with another one, their texts, and the settled spans."""
    open_up = zstandard.ZstdDecompressor()
    runs = [np.frombuffer(open_up.decompress(x), RUN) for x in table.column("runs").to_pylist()]
    settled = np.frombuffer(b"".join(table.column("settled").to_pylist()), "<i8").reshape(-1, 3)
    keys, times = np.unique(np.concatenate([r["key"] for r in runs]), return_counts=True)
    shared = keys[times > 1]
    kept, pieces = [], []
    for own, packed in zip(runs, table.column("texts"), strict=True):
        if not len(shared):
            break
        chosen = shared[np.minimum(np.searchsorted(shared, own["key"]), len(shared) - 1)] == own["key"]
        if chosen.any():
            text = open_up.decompress(packed.as_py())
            end = np.cumsum(own["size"], dtype=np.int64)
            kept.append(own[chosen])
            pieces += [text[a:b] for a, b in zip((end - own["size"])[chosen].tolist(), end[chosen].tolist(), strict=True)]
    return np.concatenate(kept) if kept else np.zeros(0, RUN), pieces, settled


def span_batch(doc: np.ndarray, start: np.ndarray, end: np.ndarray, settled: np.ndarray) -> pa.Table:
    """Settled and newly found spans as rows."""
    columns = [np.concatenate([settled[:, i], x.astype(np.int64)]) for i, x in enumerate((doc, start, end))]
    return pa.table(dict(zip(("doc_id", "start", "end"), map(pa.array, columns), strict=True)))


def flagged_spans(flag: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of marked places with one owner."""
    same = flag[1:] & flag[:-1] & (owner[1:] == owner[:-1])
    return np.flatnonzero(flag & np.r_[True, ~same]), np.flatnonzero(flag & np.r_[~same, True])


def bucket_count(text_bytes: int) -> int:
    """Buckets of about 8 MB, given that runs overlap to about three times the text."""
    return max(1, -(-3 * text_bytes // BUCKET_BYTES))


def spans_by_document(packed: DataFrame, settle: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Compare each bucket's windows; one row per document with its list of spans."""
    return (packed.groupBy("bucket").applyInArrow(settle, SPAN_SCHEMA)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
