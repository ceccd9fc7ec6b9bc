"""Removal of long byte strings that occur more than once.

Every text is read as UTF-8 bytes.  Each byte covered by a string of ``length``
bytes that also starts anywhere else in the corpus, the same document included,
is removed: no copy stays.  Strings never cross documents, overlapping
occurrences count, and all strings are judged on the input.

Strings travel as super-k-mers (see ``superkmers``).  Runs with equal content
need no sorting: they are repeated as a whole, and only one of them travels
from each slice.  The remaining runs of a minimiser are sorted as suffixes by
refinement of bucket pointers: buckets of equal 8-byte grams are split by the
bucket numbers found 8, 16, 32 ... bytes later, so each level reuses the
pointers of the one before until strings of the full length are told apart.

Defined cases: null and empty texts have no bytes; a text shorter than
``length`` loses nothing; rows without an id are returned unchanged; rows that
repeat an id should not exist, and count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm import superkmers as sk
from fundlens.llm.texts import merge_spans, other_columns, slices, span_lists, utf8, windows_within

GRAM = 16
_SLICE = 4 << 20


def _grams(data: np.ndarray) -> np.ndarray:
    """A fingerprint of the 16 bytes at each place."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", buffer=data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    eight ^= eight >> np.uint64(32)
    both = eight[:-8] * np.uint64(0xD6E8FEB86659FD93)
    both += eight[8:]
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xBF58476D1CE4E5B9)
    both ^= both >> np.uint64(32)
    return both


def _grams_of(part: pa.RecordBatch) -> np.ndarray:
    return _grams(utf8(part.column("text"))[0])


def _packer(length: int, buckets: int, frequent: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_SLICE):
            ids = np.asarray(part.column("doc_id"), dtype=np.int64)
            data, offsets = utf8(part.column("text"))
            runs = sk.anchored_runs(_grams(data), length - GRAM + 1, windows_within(offsets, length), frequent)
            if not len(runs.start):
                continue
            row = np.searchsorted(offsets, runs.start, side="right") - 1
            raw = data.tobytes()
            end = runs.stop + length - 1
            pieces = [raw[a:b] for a, b in zip(runs.start.tolist(), end.tolist(), strict=True)]
            seen: dict[bytes, int] = {}
            same = np.array([seen.setdefault(p, i) for i, p in enumerate(pieces)])
            repeated = np.bincount(same, minlength=len(pieces)) > 1
            start = runs.start - offsets[row]
            packed = np.zeros(len(pieces), sk.RUN)
            packed["key"], packed["doc"], packed["start"], packed["size"] = runs.key, ids[row], start, end - runs.start
            packed["repeated"] = repeated
            own = np.flatnonzero(same == np.arange(len(pieces)))
            settled = repeated[same]
            yield from sk.pack(packed[own], [pieces[i] for i in own.tolist()], buckets,
                               (ids[row][settled], start[settled], (end - offsets[row])[settled]))
    return run


def _number(keys: np.ndarray) -> np.ndarray:
    """Bucket numbers in key order, equal for equal keys."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.r_[False, keys[order][1:] != keys[order][:-1]])
    return ranks


def repeated_strings(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings ``data[p:p + length]`` equals that of another place.

    A string that holds a gram found once can equal no other, so pointers are
    kept only for bytes of the strings still open.
    """
    found = np.zeros(len(places), dtype=bool)
    reach = min(8, 1 << (length.bit_length() - 1))
    steps = [np.ndarray(len(data) - reach + 1, f"<u{reach}", buffer=np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)]
    pointer = np.full(len(data), -1, dtype=np.int64)
    open_places = np.arange(len(places))
    while True:
        at = places[open_places]
        edge = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + length - reach + 1, minlength=len(data) + 2)[:len(data) + 1]
        need = np.flatnonzero(np.cumsum(edge)[:len(data)] > 0)
        if not len(need):
            return found
        keys = steps[0][need] if len(steps) == 1 else (pointer[need] << np.int64(32)) | pointer[need + steps[1]]
        ranks = _number(keys)
        pointer[need] = ranks
        alone = np.zeros(len(data) + 1, dtype=np.int64)
        alone[need + 1] = np.bincount(ranks)[ranks] == 1
        alone = np.cumsum(alone)
        open_places = open_places[alone[at + length - reach + 1] == alone[at]]
        if reach == length:
            found[open_places] = True
            return found
        steps = [None, min(reach, length - reach)]
        reach += steps[1]


def _settler(length: int):
    def run(table: pa.Table) -> pa.Table:
        runs, pieces, settled = sk.unpack(table)
        if not len(runs):
            return sk.span_batch(*(np.zeros(0, np.int64),) * 3, settled)
        seen: dict[bytes, int] = {}
        same = np.array([seen.setdefault(p, i) for i, p in enumerate(pieces)])
        whole = (np.bincount(same, minlength=len(pieces)) > 1)[same]
        end = runs["start"] + runs["size"]
        doc, a, b = [runs["doc"][whole]], [runs["start"][whole]], [end[whole]]
        own = np.flatnonzero(same == np.arange(len(pieces)))
        keys, at, times = np.unique(runs["key"][own], return_inverse=True, return_counts=True)
        own = own[times[at] > 1]
        if len(own):
            size = runs["size"][own].astype(np.int64)
            data = np.frombuffer(b"".join([pieces[i] for i in own.tolist()]), np.uint8)
            offsets = np.r_[0, np.cumsum(size)]
            places = np.flatnonzero(windows_within(offsets, length))
            row = np.searchsorted(offsets, places, side="right") - 1
            first, last = sk.flagged_spans(repeated_strings(data, places, length), row)
            source = own[row[first]]
            doc.append(runs["doc"][source])
            a.append(runs["start"][source] + places[first] - offsets[row[first]])
            b.append(runs["start"][source] + places[last] - offsets[row[last]] + length)
        return sk.span_batch(*merge_spans(np.concatenate(doc), np.concatenate(a), np.concatenate(b)), settled)
    return run


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = utf8(part.column("text"))
        row, a, b = merge_spans(*span_lists(part.column("spans")))
        size = np.diff(offsets)
        a, b = np.minimum(a, size[row]), np.minimum(b, size[row])
        raw, kept = data.tobytes(), []
        by_row = np.searchsorted(row, np.arange(part.num_rows + 1)).tolist()
        first, last = (a + offsets[row]).tolist(), (b + offsets[row]).tolist()
        for i in range(part.num_rows):
            edges = [int(offsets[i]), *(x for k in range(by_row[i], by_row[i + 1]) for x in (first[k], last[k])), int(offsets[i + 1])]
            kept.append(b"".join([raw[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)]))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(size),
             pa.array(np.bincount(row, weights=b - a, minlength=part.num_rows).astype(np.int64)),
             pa.array(np.diff(by_row).astype(np.int64)), part.column("rest")],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "rest"])


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Documents without byte strings that occur more than once.

    Needs ``doc_id`` (long) and ``text``.  Returns doc_id, kept (binary, since a
    cut may split a character), n_bytes, n_removed, n_spans (maximal removed
    runs) and ``rest``, a struct of all other columns.
    """
    if length < GRAM:
        raise ValueError(f"a string has at least {GRAM} bytes")
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = plain.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    frequent = sk.frequent_grams(plain.select("text"), _grams_of, length - GRAM + 1, size[0])
    packed = plain.filter("doc_id is not null and text is not null").mapInArrow(
        _packer(length, sk.bucket_count(size[1] or 0), frequent), sk.PACKED_SCHEMA)
    spans = sk.spans_by_document(packed, _settler(length)).withColumnRenamed("doc_id", "span_doc_id")
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), other_columns(docs, "doc_id", "text"))
    joined = whole.join(spans, F.col("doc_id") == F.col("span_doc_id"), "left").drop("span_doc_id")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), whole.schema["rest"]])
    return joined.mapInArrow(_cutter, schema)
