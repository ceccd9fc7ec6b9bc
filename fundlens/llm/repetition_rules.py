"""Quality rules on repetition inside a document.

The words of each text are sorted as suffixes.  Neighbouring suffixes with a
long common prefix bound the intervals of maximal repeated substrings; the
spans of all repeats of at least ``min_words`` words are united.  A document is
kept when that union covers no more than ``max_covered`` of its words and its
longest repeat is no longer than ``max_repeat`` of them.  Very short texts, and
texts in which most words lie in repeated three-word windows, fail first.

Defined cases: a null or empty text has no words and is not kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.suffixes import longest_repeats, suffix_array
from fundlens.llm.texts import mix, other_columns, put_text_back, slices, span_hashes, utf8, words

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(marks, dtype=np.int64)][offsets])


def _covered(start: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Items per text that lie in any span."""
    n = int(first[-1])
    edge = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return _per_text(np.cumsum(edge)[:n] > 0, first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks[breaks + 1 < len(data)] + 1)
    row = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.r_[breaks, len(data)][np.searchsorted(breaks, starts)], offsets[row + 1])
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, row = starts[worded], ends[worded], row[worded]
    name = mix(span_hashes(data, starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, once = np.unique(name, return_index=True)
    n = len(offsets) - 1
    return np.bincount(row, minlength=n) - np.bincount(row[once], minlength=n)


def measure(data: np.ndarray, offsets: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """All measures of a slice of texts."""
    starts, ends, first = words(data, offsets)
    visible = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(visible, starts, 1)
    np.add.at(visible, ends, -1)
    inside = np.cumsum(visible[:-1], dtype=np.int8) > 0
    count = np.diff(first)
    places, shared = suffix_array(span_hashes(data, starts, ends), np.repeat(np.arange(len(count)), count))
    repeat = longest_repeats(places, shared)
    triples, long = np.flatnonzero(repeat >= 3), np.flatnonzero(repeat >= min_words)
    longest = np.zeros(len(count), dtype=np.int64)
    np.maximum.at(longest, np.searchsorted(first, long, side="right") - 1, repeat[long])
    return {
        "n_words": count,
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": _repeated_lines(data, offsets, starts),
        "n_repeat_words": _covered(triples, np.full(len(triples), 3), first),
        "covered_words": _covered(long, repeat[long], first),
        "longest_repeat": longest,
    }


def apply_repetition_rules(docs: DataFrame, min_words: int = 10, max_covered: float = 0.3, max_repeat: float = 0.3,
                           keep_text: bool = False) -> DataFrame:
    """Measure every document and say whether it passes.

    Needs ``doc_id`` and ``text``.  Returns doc_id, the measures, base_failed,
    kept and ``rest``, a struct of all other columns (with the text, if asked).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = measure(*utf8(part.column("text")), min_words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES),
                                              *(part.column(c) for c in returned)], ["doc_id", *MEASURES, *returned])

    returned = ("rest", "text") if keep_text else ("rest",)
    rows = docs.select("doc_id", F.col("text").cast("string"), other_columns(docs, "doc_id", "text"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(m, T.LongType()) for m in MEASURES), *(rows.schema[c] for c in returned)])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & (F.col("covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat * F.col("n_words"))
    measured = rows.mapInArrow(run, schema)
    return (put_text_back(measured, docs) if keep_text else measured).withColumn("base_failed", failed).withColumn("kept", kept)
