"""Token ids of documents, cut into pieces that fit a training sequence.

A word's ids do not depend on its neighbours in vocabularies that drop white
space, so each distinct word is encoded once and then looked up; a bounded
cache of two generations keeps the frequent words.  Such a vocabulary must
split at white space; ``tokenize_pieces`` is meant for those alone.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.texts import other_columns, slices

CACHED = 300_000
_LONG_WORD = 64
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
MARKS = ".,;:!?#$%&*|"  # always apart from a letter before them


class WordIds(dict):
    """Maps a white-space separated word to its ids as little-endian 32-bit bytes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.model = Tokenizer.from_str(definition)
        self.model.encode_special_tokens = True
        self.older: dict[bytes, bytes] = {}
        from tokenizers import pre_tokenizers

        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): as_bytes(c)[0][0] for c in map(chr, range(97, 256)) if _LATIN(c)}
        self.merge = self.model.model.tokenize
        self.direct = self._merged("Éclaßí") == self.model.encode("Éclaßí", add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        """Ids of a word of Latin letters, which normalising only turns to lower case."""
        return [t.id for t in self.merge(word.lower().translate(self.letters))]

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            core = text.rstrip(MARKS)
            if core != text and core[-1:].isalpha():
                ids = self[core.encode()] + self[text[len(core):].encode()]
            elif self.direct and _LATIN(text):
                ids = array("I", self._merged(text)).tobytes()
            else:
                ids = array("I", self.model.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= _LONG_WORD:
            if len(self) >= CACHED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids, each document followed by ``end_id``.

    Needs ``doc_id`` and ``text``; a null text is empty and becomes one piece
    with the end id alone.  Only longer documents are cut.  Returns doc_id,
    piece (from 0), start (ids of the document before it), length, ids
    (little-endian 32-bit binary) and ``rest``, a struct of all other columns.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(spark.read.text(tokenizer_path, wholetext=True).first().value)
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = WordIds(definition.value).__getitem__
        for part in slices(batches, limit=4 << 20):
            rows, pieces = [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                ids = b"".join(map(look_up, (text or "").encode().lower().split())) + end
                for at in range(0, len(ids), width):
                    rows.append((i, at // width))
                    pieces.append(ids[at:at + width])
            row, number = np.array(rows, dtype=np.int64).reshape(-1, 2).T
            size = np.array([len(p) // 4 for p in pieces], dtype=np.int64)
            own = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(own), pa.array(number.astype(np.int32)), pa.array(number * capacity), pa.array(size),
                 pa.array(pieces, pa.binary()), part.column("rest").take(own)], ["doc_id", "piece", "start", "length", "ids", "rest"])

    rows = docs.select("doc_id", F.col("text").cast("string"), other_columns(docs, "doc_id", "text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), rows.schema["rest"]])
    return rows.mapInArrow(run, schema)
