r"""Draws documents that resemble a target collection.

Every run of up to ``longest`` consecutive words is a feature and falls into one
of 10,000 buckets by its checksum.  A bucket's gain says how much more frequent
it is in the target than in the corpus, and a document's weight is the mean gain
of its features.  Adding random noise to the weights and taking the highest sums
draws without replacement in proportion to the exponential of the weight.

The weights are summed bit by bit.  Bit j of a document's 10,000 bucket counts is
one plane of 10,000 bits, and bit k of the gains' absolute values another, one
for gains above and one for gains below zero.  The bits that two planes share,
counted and multiplied by 2^(j+k), add up to the exact sum of integers.

A word is a run of letters, digits and characters outside ASCII, with A-Z in
lower case.

Defined cases: a null or empty text has no features and weight 0, and is never
drawn unless ``least_words`` is 0; an empty target or corpus counts as zero
everywhere.  A row without doc_id has the noise of an empty id and comes first
among ties.  Rows that share a doc_id share their noise and are drawn one by one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.texts import slices, utf8, words
from fundlens.session import checkpoint_root

BUCKETS = 10_000
_PLANE = -(-BUCKETS // 64) * 64
_ROWS = 256  # documents whose counts are spread out at once
_LONG = 64  # features of more bytes get their checksum one by one
_GAP = np.zeros(256, dtype=bool)
_GAP[:128] = [not (chr(b).isalnum()) for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each data[start:end], all of them one byte further at a time."""
    length = ends - starts
    out = np.zeros(len(starts), dtype=np.uint32)
    for i in np.flatnonzero(length > _LONG):
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    rest = np.flatnonzero(length <= _LONG)
    rest = rest[np.argsort(-length[rest], kind="stable")]
    at, size = starts[rest], -length[rest]
    state = np.full(len(rest), 0xFFFFFFFF, dtype=np.uint32)
    for step in range(-int(size[0]) if len(rest) else 0):
        live = int(np.searchsorted(size, -step))  # longer features come first
        part = state[:live]
        state[:live] = _CRC[(part ^ data[at[:live] + step]) & 0xFF] ^ (part >> 8)
    out[rest] = ~state
    return out


def feature_buckets(column: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every feature of a column of texts, and the number of words of each row."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, first = words(data, offsets, _GAP)
    if longest > 1:  # write the words anew with one space after each
        length = ends - starts
        spaced = np.full(int(length.sum()) + len(length), 32, dtype=np.uint8)
        spaced[np.arange(len(spaced) - len(length)) + np.repeat(np.arange(len(length)), length)] = data[~_GAP[data]]
        data, ends = spaced, np.cumsum(length + 1) - 1
        starts = ends - length
    row = np.repeat(np.arange(len(column)), np.diff(first))
    bucket, owner = [], []
    for size in range(1, longest + 1):
        fits = np.flatnonzero(row[size - 1:] == row[:len(row) - size + 1]) if len(row) >= size else np.zeros(0, np.int64)
        bucket.append(checksums(data, starts[fits], ends[fits + size - 1]) % BUCKETS)
        owner.append(row[fits])
    return np.concatenate(bucket).astype(np.int64), np.concatenate(owner), np.diff(first)


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task sends at most 10,000 sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for part in slices(batches):
            total += np.bincount(feature_buckets(part.column(0), longest)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, features long")
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, features in sums.groupBy("bucket").agg(F.sum("features")).collect():
        out[bucket] = features
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _planes(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The bits of non-negative integers, one plane of 64-bit words for each power of two."""
    wide = np.zeros((*values.shape[:-1], _PLANE), dtype=bool)
    for power in range(int(values.max(initial=0)).bit_length()):
        wide[..., :BUCKETS] = (values >> power) & 1
        yield power, np.packbits(wide, axis=-1).view(np.uint64)


def weight_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The exact sum of counts times gains for each row of counts, by shared bits."""
    signed = [(sign, *plane) for sign in (1, -1) for plane in _planes(np.maximum(sign * gains, 0))]
    out = np.zeros(len(counts), dtype=np.int64)
    for power, bits in _planes(counts):
        rows = np.flatnonzero(bits.any(axis=1))
        for sign, weight, mask in signed:
            shared = np.bitwise_count(bits[rows] & mask).sum(axis=1, dtype=np.int64)
            out[rows] += sign * (shared << (power + weight))
    return out


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain of the features, rounded down) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bucket, row, n_words = feature_buckets(part.column("text"), longest)
            order = np.argsort(row, kind="stable")
            bucket, row = bucket[order], row[order]
            n = np.bincount(row, minlength=part.num_rows)
            total = np.zeros(part.num_rows, dtype=np.int64)
            for at in range(0, part.num_rows, _ROWS):
                size = min(_ROWS, part.num_rows - at)
                low, high = np.searchsorted(row, (at, at + size))
                cells = (row[low:high] - at) * BUCKETS + bucket[low:high]
                total[at:at + size] = weight_sums(np.bincount(cells, minlength=size * BUCKETS).reshape(size, BUCKETS), gains)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw_highest(scored: DataFrame, percent: int) -> DataFrame:
    """Adds the rank of the ``percent`` highest scores among the rows marked ``eligible``; others get null.

    Scores are whole numbers within a narrow range, so the rows above each of them
    are counted on a small table, and only rows with equal scores are sorted together.
    """
    sizes = scored.filter("eligible").groupBy("score").agg(F.count("*").alias("size"))
    running = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = sizes.select("score", (F.sum("size").over(running) - F.col("size")).alias("above"), F.sum("size").over(Window.partitionBy()).alias("all"))
    reached = above.select("score", "above", F.floor(F.col("all") * percent / 100).alias("quota")).filter("above < quota")
    near = scored.filter("eligible").join(F.broadcast(reached), "score")  # at most one row for each possible score
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = near.withColumn("rank", F.when(place <= F.col("quota"), place)).select(*scored.columns, "rank")
    others = scored.filter("not eligible").union(scored.filter("eligible").join(F.broadcast(reached.select("score")), "score", "left_anti").select(scored.columns))
    return ranked.union(others.withColumn("rank", F.lit(None).cast("long")))


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                     longest: int = 1) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank among those drawn (null if it isn't).

    Needs ``doc_id`` and ``text`` in ``docs`` and ``text`` in ``target``.  Draws ``percent`` per
    cent of the documents with at least ``least_words`` words, rounded down.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = document_weights(docs, gains, longest).select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible")).checkpoint()
    return draw_highest(scored, percent).drop("eligible")
