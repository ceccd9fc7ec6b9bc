"""Byte-level BPE by tree reduction.

A text is first cut by the vocabulary's split pattern, and each match is
encoded on its own.  A match is encoded by halves: pieces of up to four characters go to
the ``tiktoken`` library as they are, and two encoded neighbours are joined by encoding
again a window of tokens around the seam.  The window grows until the pair of tokens at each of
its edges encodes to itself.  A token sequence in which every neighbouring pair
does so is the encoding of its bytes, so everything outside the window stands.
Encodings therefore form a monoid, and a very long match costs no more per byte
than a short one.  Decoding joins the tokens' bytes up the same tree.

Defined cases: null and empty texts have no tokens; unknown ids cannot occur,
since the 256 single bytes must be in the vocabulary.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.texts import other_columns, slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 4  # longer matches are encoded by halves
SHORT = 48  # longer pieces are merged with a heap, and longer matches not remembered
CACHED = 200_000


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """A rank file: one line per token with its bytes in base64 and its id."""
    rows = spark.read.text(path).filter("value != ''").collect()
    return {base64.b64decode(a): int(b) for a, b in (r.value.split() for r in rows)}


class TreeEncoder(dict):
    """Maps a match of the split pattern to its ids as little-endian 32-bit bytes.

    Works as a cache of two generations, so rare matches leave and frequent
    ones stay, and memory is bounded.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.leaves: dict[str, list[int]] = {}
        self.tokens = {i: t for t, i in ranks.items()}
        self.leaf = tiktoken.Encoding("leaf", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.encode(piece)).tobytes()
        if len(self) >= CACHED:
            self.older = dict(self)
            self.clear()
        if len(piece) <= SHORT:
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours by rank, the leftmost first among equals."""
        ranks = self.ranks
        if len(piece) > SHORT:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        scores = [ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
        while scores:
            best = min(scores)
            if best == 1 << 30:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 30)
            if i < len(scores):
                scores[i] = ranks.get(parts[i] + parts[i + 1], 1 << 30)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap, for the rare seam whose window grows long."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if before[i] >= 0 and (rank := ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(heap, (rank, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out

    def stands(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens encode to themselves."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= CACHED:
                self.pairs.clear()
            known = self.pairs[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours."""
        if left and right and self.stands(left[-1], right[0]):
            return left + right
        i, j = min(1, len(left)), min(1, len(right))
        while True:
            middle = self.merge(b"".join([self.tokens[t] for t in left[len(left) - i:] + right[:j]]))
            left_stands = i == len(left) or self.stands(left[-i - 1], middle[0])
            right_stands = j == len(right) or self.stands(middle[-1], right[j])
            if left_stands and right_stands:
                return left[:len(left) - i] + middle + right[j:]
            i = i if left_stands else min(len(left), 2 * i)
            j = j if right_stands else min(len(right), 2 * j)

    def encode(self, piece: str) -> list[int]:
        """The ids of one match, by halves."""
        if len(piece) <= LEAF:
            ids = self.leaves.get(piece)
            if ids is None:
                if len(self.leaves) >= CACHED:
                    self.leaves.clear()
                ids = self.leaves[piece] = self.leaf(piece)
            return ids
        half = len(piece) // 2
        return self.join(self.encode(piece[:half]), self.encode(piece[half:]))


def _lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(p) // 4 for p in parts])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """Token ids of every text.

    Needs ``doc_id`` and ``text``.  Returns doc_id, ids (array of int) and
    ``rest``, a struct of all other columns.
    """
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up, split = TreeEncoder(known.value).__getitem__, regex.compile(pattern).findall
        for part in slices(batches, limit=2 << 20):
            ids = [b"".join(map(look_up, split(t))) if t else b"" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids), part.column("rest")], ["doc_id", "ids", "rest"])

    rows = docs.select("doc_id", F.col("text").cast("string"), other_columns(docs, "doc_id", "text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())), rows.schema["rest"]])
    return rows.mapInArrow(run, schema)


def decode_tokens(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    """The bytes of a token sequence, joined up the tree."""
    if len(ids) <= 4096:
        return b"".join(map(tokens.__getitem__, ids))
    half = len(ids) // 2
    return decode_tokens(ids[:half], tokens) + decode_tokens(ids[half:], tokens)


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes of each row's ``ids``."""
    known = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in known.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                column = part.column("ids")
                ids = column.flatten().to_numpy().tolist()
                ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
                texts = [decode_tokens(ids[a:b], tokens) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(run, schema)
