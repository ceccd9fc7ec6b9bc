"""Passage and string removal against plain readings of their rules."""

import random

import pytest
from pyspark.sql import functions as F

from fundlens.llm import substring_dedup, superkmers
from fundlens.llm.substring_dedup import remove_repeated_passages
from fundlens.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, spans string, rest string, n_words int"


def made_up_texts(seed, copies=3):
    """Random texts over few words, with copied passages, odd white space and odd rows."""
    rng = random.Random(seed)
    vocabulary = [chr(97 + i) * (1 + i % 3) for i in range(12)] + ["é", "naïve", "漢字", " x"]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 90))] for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "a " * 300, "ab" * 500]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 60))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t\r"]) for w in words))
    texts += rng.choices(texts, k=10) * copies
    rng.shuffle(texts)
    return [(i * 3 + 1, t, "x", None, 7) for i, t in enumerate(texts)]


def expected_passages(rows, size):
    first, out = {}, {}
    docs = {i: (t or "").encode().split() for i, t, *_ in rows}
    for i in sorted(docs):
        for at in range(len(docs[i]) - size + 1):
            first.setdefault(tuple(docs[i][at:at + size]), (i, at))
    for i, words in docs.items():
        gone = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at:at + size])] != (i, at):
                gone |= set(range(at, at + size))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def expected_strings(rows, size):
    seen, out = {}, {}
    docs = {i: (t or "").encode() for i, t, *_ in rows}
    for data in docs.values():
        for at in range(len(data) - size + 1):
            seen[data[at:at + size]] = seen.get(data[at:at + size], 0) + 1
    for i, data in docs.items():
        gone = set()
        for at in range(len(data) - size + 1):
            if seen[data[at:at + size]] > 1:
                gone |= set(range(at, at + size))
        runs = sum(k - 1 not in gone for k in gone)
        out[i] = (len(data), len(gone), runs, bytes(b for k, b in enumerate(data) if k not in gone))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    rows = made_up_texts(seed)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = expected_passages(rows, 20)
    assert {r.doc_id for r in found} == want.keys()
    for r in found:
        kept = b" ".join((r.text or "").encode().split()).decode()
        assert (r.n_words, r.n_removed, kept) == want[r.doc_id]
        assert r.rest.n_words == 7 and r.rest.spans == "x"


@pytest.mark.parametrize("length", [33, 100, 400])
def test_strings_match_brute_force(spark, length):
    rows = made_up_texts(length)
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()
    want = expected_strings(rows, length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


def test_many_buckets_and_frequent_grams_change_nothing(spark, monkeypatch):
    rows = made_up_texts(5, copies=8)
    monkeypatch.setattr(superkmers, "BUCKET_BYTES", 500)
    monkeypatch.setattr(superkmers, "FREQUENT_SHARE", 1e-9)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want = expected_passages(rows, 20)
    assert {r.doc_id: r.n_removed for r in found} == {i: x[1] for i, x in want.items()}


def test_odd_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (6, text), (7, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert found == [(0, 0), (5, 0), (5, 0), (6, 40), (7, 0)]
    empty = docs.filter(F.lit(False))
    assert remove_repeated_passages(empty).count() == remove_repeated_strings(empty).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, window=substring_dedup.GRAM - 1)
