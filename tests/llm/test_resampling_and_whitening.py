"""Importance resampling and whitening against plain readings of their rules."""

import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from fundlens.llm.embedding_whitening import pair_squares, whiten_vectors
from fundlens.llm.importance_resampling import BUCKETS, checksums, resample_towards, weight_sums

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected_draw(docs, target, longest):
    """Weight, score and rank of every document, feature by feature."""
    docs = [(i, *buckets(t, longest)) for i, t in docs]
    s, t = Counter(b for d in docs for b in d[2]), Counter(b for x in target for b in buckets(x, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for i, n_words, found in docs:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(fit[:30 * len(fit) // 100])}
    return {(r[0], *r[2:], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_count(spark, longest):
    rng = np.random.default_rng(3)
    words = np.array(["red", "Green", "blue", "Été", "x1", "漢字", "end"])
    docs = [(i, " ,".join(rng.choice(words, rng.integers(0, 60)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "..."), (503, "w" * 5000 + " " + "b " * 3000), (504, "same text " * 20), (505, "same text " * 20)]
    target = ["blue x1 blue", "漢字 end", None]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as eligible")
    found = resample_towards(rows.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), 30, longest=longest)
    assert {tuple(r) for r in found.collect()} == expected_draw(docs, target, longest)


def test_resampling_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample_towards(empty, empty).collect() == []
    same = spark.createDataFrame([(None, "a b"), (7, "c"), (7, "c")], "doc_id long, text string")
    assert sorted(r["rank"] for r in resample_towards(same, empty, percent=100, least_words=0).collect()) == [1, 2, 3]


def test_shared_bits_add_up_to_the_product():
    rng = np.random.default_rng(4)
    counts, gains = rng.integers(0, 5000, (3, BUCKETS)), rng.integers(-20000, 20000, BUCKETS)
    assert weight_sums(counts, gains).tolist() == (counts @ gains).tolist()
    data = np.frombuffer(b"abcdefgh" * 40, dtype=np.uint8)
    starts, ends = np.array([0, 3, 5, 9]), np.array([300, 3, 6, 40])
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def test_whitening_equals_exact_fractions(spark):
    rng = np.random.default_rng(5)
    plain = (rng.standard_normal((300, 4)) @ rng.standard_normal((4, 4))).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(plain + odd)], "vec_id long, embedding array<double>, component string")
    found = whiten_vectors(rows.repartition(4), components=3).collect()
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in plain]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = [[n * c - s for c, s in zip(v, sums)] for v in x]
    cov = np.array([[float(Fraction(sum(v[i] * v[j] for v in centred), n**3)) for j in range(4)] for i in range(4)])
    values, directions = np.linalg.eigh(cov)
    assert len(found) == 3 * n and {r.n for r in found} == {n}
    for r in found:
        e, v = values[-r.component], directions[:, -r.component]
        assert r.deviation == sum(c * c for c in centred[r.vec_id])
        assert abs(r.whitened) == pytest.approx(abs(np.array(centred[r.vec_id]) / n @ v / e**0.5), abs=1e-9)
        assert r.explained == pytest.approx(e / np.trace(cov)) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten_vectors(spark.createDataFrame([], schema)).collect() == []
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).collect() == []
    flat = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 2.0])], schema)).collect()
    assert {(r.component, abs(r.whitened), r.explained) for r in flat} == {(1, 1.0, 1.0)}


def test_squares_beyond_64_bits_stay_exact():
    grid = np.array([[2**40, -3], [5, 2**40]])
    assert [int(v) for v in pair_squares(grid)] == [2**80 + 25, 9 + 2**80, (2**40 - 3) ** 2 + (2**40 + 5) ** 2]
