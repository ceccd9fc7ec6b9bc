"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes, so it needs no tokenizer or script tables.  Each
text is cut into segments of ``SEGMENT`` bytes, all of which are read; the
forward and the backward state label every position, and a document's score for
a language is the mean of its positions' probabilities.

Training runs in numpy by backpropagation through time on a bounded sample of
labelled texts.  Every language has a share in it, however rare it is.  The
sample is chosen by a hash of the text, each distinct text once, and holds a
passage from a place that the hash also picks.

Defined cases: a null text, or one without a letter, is ``und`` with score 0;
so is every text when there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.texts import other_columns, put_text_back, slices, utf8

SEGMENT = 64
UNDETERMINED = "und"
LEAST_TEXTS = 30
_BATCH = 2048


@dataclass
class ByteNetwork:
    """Weights; the first axis of ``inputs`` and ``states`` is the reading direction."""

    languages: list[str]
    inputs: np.ndarray   # 2 x 256 x 3H: what each byte adds to the update gate, reset gate and candidate
    states: np.ndarray   # 2 x H x 3H
    labels: np.ndarray   # 2H x languages
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.labels, self.bias]


def _gate(x: np.ndarray) -> np.ndarray:
    """A piecewise linear sigmoid."""
    x *= 0.2
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def read_states(net: ByteNetwork, text: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of both directions at every position of ``text`` (positions x segments)."""
    steps, size = text.shape
    width = net.states.shape[1]
    out = np.empty((steps, size, 2 * width), np.float32)
    h = np.zeros((2, size, width), np.float32)
    for t in range(steps):
        a = np.stack([net.inputs[0].take(text[t], axis=0), net.inputs[1].take(text[steps - 1 - t], axis=0)])
        u = h @ net.states
        gates = _gate(a[..., :2 * width] + u[..., :2 * width])
        z, r = gates[..., :width], gates[..., width:]
        new = np.tanh(a[..., 2 * width:] + r * u[..., 2 * width:])
        if keep is not None:
            keep.append((h, u[..., 2 * width:], gates, new))
        h = new + z * (h - new)
        out[t, :, :width] = h[0]
        out[steps - 1 - t, :, width:] = h[1]
    return out


def probabilities(net: ByteNetwork, states: np.ndarray) -> np.ndarray:
    """Language probabilities at every position."""
    scores = states @ net.labels + net.bias
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return scores


def gradients(net: ByteNetwork, text: np.ndarray, language: np.ndarray, inside: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss of all labelled positions and its gradients, by backpropagation through time."""
    steps, size = text.shape
    width = net.states.shape[1]
    kept: list = []
    states = read_states(net, text, kept)
    p = probabilities(net, states)
    each = np.arange(size)
    loss = -(np.log(p[:, each, language] + 1e-9) * inside).sum() / inside.sum()
    p[:, each, language] -= 1
    p *= (inside / inside.sum())[..., None]
    d_labels = np.tensordot(states, p, ((0, 1), (0, 1)))
    d_states = p @ net.labels.T
    d_inputs, d_u = np.zeros_like(net.inputs), np.zeros_like(net.states)
    back = np.zeros((2, size, width), np.float32)
    for t in range(steps - 1, -1, -1):
        h, un, gates, new = kept[t]
        z, r = gates[..., :width], gates[..., width:]
        back[0] += d_states[t, :, :width]
        back[1] += d_states[steps - 1 - t, :, width:]
        d_new = back * (1 - z) * (1 - new * new)
        slope = 0.2 * ((gates > 0) & (gates < 1))
        d_gates = np.concatenate([back * (h - new), d_new * un], axis=-1) * slope
        d_a = np.concatenate([d_gates, d_new], axis=-1)
        d_h = np.concatenate([d_gates, d_new * r], axis=-1)
        for way, row in ((0, text[t]), (1, text[steps - 1 - t])):
            one = np.zeros((256, size), np.float32)
            one[row, each] = 1
            d_inputs[way] += one @ d_a[way]
        d_u += h.transpose(0, 2, 1) @ d_h
        back = back * z + d_h @ net.states.transpose(0, 2, 1)
    return float(loss), [d_inputs, d_u, d_labels, p.sum(axis=(0, 1))]


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte and size of each segment."""
    size = np.diff(offsets)
    many = -(-size // SEGMENT)
    row = np.repeat(np.arange(len(size)), many)
    at = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    start = offsets[row] + at * SEGMENT
    return row, start, np.minimum(SEGMENT, offsets[row + 1] - start)


def _layout(padded: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.arange(SEGMENT)[:, None]
    inside = place < size
    return padded[start + place] * inside, inside


def train(texts: list[str], labels: list[str], width: int = 8, rounds: int = 350, batch: int = 192, seed: int = 0) -> ByteNetwork:
    """Fit the network with Adam on random segments of the texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    language = np.searchsorted(languages, labels)
    raw = [t.encode() for t in texts]
    offsets = np.r_[0, np.cumsum([len(r) for r in raw])]
    padded = np.frombuffer(b"".join(raw) + bytes(SEGMENT), np.uint8)
    row, start, size = segments(padded, offsets)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    net = ByteNetwork(languages, draw(2, 256, 3 * width, scale=0.5), draw(2, width, 3 * width, scale=width ** -0.5),
                      draw(2 * width, len(languages), scale=0.3), np.zeros(len(languages), np.float32))
    mean, square = ([np.zeros_like(a) for a in net.arrays()] for _ in range(2))
    for step in range(1, rounds + 1):
        own = rng.integers(0, len(row), batch)
        text, inside = _layout(padded, start[own], size[own])
        _, found = gradients(net, text, language[row[own]], inside.astype(np.float32))
        rate = 0.02 * min(1, step / 20) * (1 - 0.9 * step / rounds)
        for a, g, m, s in zip(net.arrays(), found, mean, square, strict=True):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return net


def predict(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities of each text; zeros for an empty one."""
    row, start, size = segments(data, offsets)
    padded = np.concatenate([data, np.zeros(SEGMENT, np.uint8)])
    total = np.zeros((len(row), len(net.languages)))
    for at in range(0, len(row), _BATCH):
        text, inside = _layout(padded, start[at:at + _BATCH], size[at:at + _BATCH])
        p = probabilities(net, read_states(net, text))
        p *= inside[..., None]
        total[at:at + _BATCH] = p.sum(axis=0)
    sums = np.stack([np.bincount(row, t, len(offsets) - 1) for t in total.T], axis=1)
    return sums / np.maximum(1, np.diff(offsets))[:, None]


def language_shares(texts: dict[str, int], sample: int) -> dict[str, int]:
    """How many texts of each language to train on: as equal as their numbers allow, and ``LEAST_TEXTS`` or all in any case."""
    shares, left = {}, sample
    for i, (lang, n) in enumerate(sorted(texts.items(), key=lambda t: (t[1], t[0]))):
        shares[lang] = min(n, max(LEAST_TEXTS, left // (len(texts) - i)))
        left = max(0, left - shares[lang])
    return shares


def fit_language_model(labelled: DataFrame, sample: int = 3000, passage: int = 320) -> ByteNetwork | None:
    """Train on about ``sample`` distinct texts (columns ``text`` and ``lang``), a passage of each.

    Each language gives its texts with the lowest hashes, up to a bound set from its number of texts.
    """
    name = F.xxhash64("text")
    place = 1 + F.pmod(name, F.greatest(F.lit(1), F.length("text") - passage))
    lettered = labelled.filter(r"lang is not null and text rlike '\\p{L}'")
    texts = {r.lang: max(1, r.n) for r in lettered.groupBy("lang").agg(F.approx_count_distinct(name).alias("n")).collect()}
    if not texts:
        return None
    bounds = [(lang, min(2**63 - 1, (2**64 * share // texts[lang]) - 2**63)) for lang, share in language_shares(texts, sample).items()]
    chosen = F.broadcast(labelled.sparkSession.createDataFrame(bounds, "lang string, bound long"))
    rows = (lettered.select(name.alias("name"), "lang", F.substring(F.col("text"), place.cast("int"), F.lit(passage)).alias("passage"))
            .join(chosen, "lang").filter("name <= bound").groupBy("name", "lang").agg(F.min("passage").alias("passage")).collect())
    rows.sort(key=lambda r: (r.name, r.lang))
    return train([r.passage for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, net: ByteNetwork | None, keep_text: bool = False) -> DataFrame:
    """The likeliest language of every text.

    Needs ``doc_id`` and ``text``.  Returns doc_id, lang_pred, score and
    ``rest``, a struct of all other columns (with the text, if asked).
    """
    returned = ("rest", "text") if keep_text else ("rest",)
    rows = docs.select("doc_id", F.col("text").cast("string"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
                       other_columns(docs, "doc_id", "text"))
    known = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = known.value
        for part in slices(batches, limit=2 << 20):
            lettered = np.asarray(part.column("lettered").to_numpy(zero_copy_only=False), dtype=bool)
            if own is None:
                name, score = np.full(part.num_rows, UNDETERMINED), np.zeros(part.num_rows)
            else:
                p = predict(own, *utf8(part.column("text")))
                name = np.where(lettered, np.array(own.languages, dtype=object)[p.argmax(axis=1)], UNDETERMINED)
                score = np.where(lettered, np.minimum(1, p.max(axis=1)), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(name.tolist(), pa.string()), pa.array(score),
                                              *(part.column(c) for c in returned)], ["doc_id", "lang_pred", "score", *returned])

    schema = T.StructType([rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           *(rows.schema[c] for c in returned)])
    found = rows.mapInArrow(run, schema)
    return put_text_back(found, docs) if keep_text else found
