"""Removal of word passages that occur earlier in the corpus.

A window is ``window`` consecutive words of one document.  Each word that lies
in a window whose word sequence also starts earlier (in a document with a
smaller id, or earlier in the same document) is removed; the first occurrence
stays.  All windows are judged on the input.

Windows travel as super-k-mers (see ``superkmers``).  Copies inside one slice
of a scan are settled there: only the earliest of them travels, so a passage
that a third of all documents share costs one row per slice, not per document.
In each bucket the windows are sorted by fingerprint, and all but the first of
equal ones are marked.

Defined cases: a null or empty text has no words; a document shorter than the
window loses nothing; rows without an id are returned unchanged; rows that
repeat an id are taken as the same document and do not count as earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm import superkmers as sk
from fundlens.llm.texts import (merge_spans, mix, other_columns, slices, span_hashes, span_lists,
                                utf8, windows_within, words)

GRAM = 3


def _gram_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    word = span_hashes(data, starts, ends)
    if len(word) < GRAM:
        return word[:0]
    return mix(word[:-2] + word[1:-1] * np.uint64(0x9FB21C651E98DF25) + word[2:] * np.uint64(0xA0761D6478BD642F))


def _grams_of(part: pa.RecordBatch) -> np.ndarray:
    data, offsets = utf8(part.column("text"))
    starts, ends, _ = words(data, offsets)
    return _gram_hashes(data, starts, ends)


def _packer(window: int, buckets: int, frequent: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=6 << 20):
            ids = np.asarray(part.column("doc_id"), dtype=np.int64)
            if len(ids) > 1 and (ids[1:] < ids[:-1]).any():
                order = np.argsort(ids, kind="stable")
                part, ids = part.take(pa.array(order)), ids[order]
            data, offsets = utf8(part.column("text"))
            starts, ends, first = words(data, offsets)
            if not len(starts):
                continue
            runs = sk.anchored_runs(_gram_hashes(data, starts, ends), window - GRAM + 1, windows_within(first, window), frequent)
            if not len(runs.start):
                continue
            row = np.searchsorted(first, runs.start, side="right") - 1
            raw = data.tobytes()
            last = runs.stop + window - 2
            pieces = [raw[a:b] for a, b in zip(starts[runs.start].tolist(), ends[last].tolist(), strict=True)]
            seen: dict[bytes, int] = {}
            earliest = np.array([seen.setdefault(p, i) for i, p in enumerate(pieces)])
            start = runs.start - first[row]
            packed = np.zeros(len(pieces), sk.RUN)
            packed["key"], packed["doc"], packed["start"] = runs.key, ids[row], start
            packed["size"] = ends[last] - starts[runs.start]
            travels = earliest == np.arange(len(pieces))
            later = ~travels & ((ids[row] != ids[row][earliest]) | (start != start[earliest]))
            own = np.flatnonzero(travels)
            yield from sk.pack(packed[own], [pieces[i] for i in own.tolist()], buckets,
                               (ids[row][later], start[later], (last + 1 - first[row])[later]))
    return run


def _settler(window: int):
    def run(table: pa.Table) -> pa.Table:
        runs, pieces, settled = sk.unpack(table)
        if not len(runs):
            return sk.span_batch(*(np.zeros(0, np.int64),) * 3, settled)
        order = np.lexsort((runs["start"], runs["doc"]))
        runs = runs[order]
        data = np.frombuffer(b" ".join([pieces[i] for i in order.tolist()]), np.uint8)
        offsets = np.r_[0, np.cumsum(runs["size"].astype(np.int64) + 1)]
        offsets[-1] -= 1
        starts, ends, first = words(data, offsets)
        word = span_hashes(data, starts, ends)
        at = np.flatnonzero(windows_within(first, window))
        name = span_hashes(word, at, at + window)
        row = np.searchsorted(first, at, side="right") - 1
        doc, start = runs["doc"][row], runs["start"][row] + at - first[row]
        order = np.argsort(name, kind="stable")
        new = np.r_[True, name[order][1:] != name[order][:-1]]
        head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.zeros(len(at), dtype=bool)
        later[order] = (doc[head] != doc[order]) | (start[head] != start[order])
        a, b = sk.flagged_spans(later, row)
        return sk.span_batch(*merge_spans(doc[a], start[a], start[b] + window), settled)
    return run


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = utf8(part.column("text"))
        starts, ends, first = words(data, offsets)
        row, a, b = merge_spans(*span_lists(part.column("spans")))
        a, b = np.minimum(a + first[row], first[row + 1]), np.minimum(b + first[row], first[row + 1])
        texts = part.column("text").to_pylist()
        raw = data.tobytes()
        removed = np.bincount(row, weights=b - a, minlength=len(texts)).astype(np.int64)
        ends_at = np.r_[starts, len(raw)]
        by_row = np.searchsorted(row, np.arange(len(texts) + 1))
        for i in np.flatnonzero(removed).tolist():
            at, kept = int(offsets[i]), []
            for k in range(by_row[i], by_row[i + 1]):
                kept.append(raw[at:ends_at[a[k]]])
                at = int(min(ends_at[b[k]], offsets[i + 1]))
            kept.append(raw[at:offsets[i + 1]])
            texts[i] = b"".join(kept).decode()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(first)), pa.array(removed), part.column("rest")],
            ["doc_id", "text", "n_words", "n_removed", "rest"])


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the passages that occur earlier.

    Needs ``doc_id`` (long) and ``text``.  Returns doc_id, text (the kept words
    with the white space around them), n_words, n_removed and ``rest``, a
    struct of all other columns.
    """
    if window < GRAM:
        raise ValueError(f"a window has at least {GRAM} words")
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = plain.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    frequent = sk.frequent_grams(plain.select("text"), _grams_of, window - GRAM + 1, size[0])
    packed = plain.filter("doc_id is not null and text is not null").mapInArrow(
        _packer(window, sk.bucket_count(size[1] or 0), frequent), sk.PACKED_SCHEMA)
    spans = sk.spans_by_document(packed, _settler(window)).withColumnRenamed("doc_id", "span_doc_id")
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), other_columns(docs, "doc_id", "text"))
    joined = whole.join(spans, F.col("doc_id") == F.col("span_doc_id"), "left").drop("span_doc_id")
    schema = T.StructType([*whole.select("doc_id", "text").schema, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), whole.schema["rest"]])
    return joined.mapInArrow(_cutter, schema)
