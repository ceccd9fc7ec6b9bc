"""Language, repetition, tokens and packing against plain readings of their rules."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm import language_id, tree_bpe
from fundlens.llm.pattern_packing import assign_sequences, pack_documents, plan_packing
from fundlens.llm.repetition_rules import apply_repetition_rules
from tests.llm.test_repeated_text import SCHEMA, made_up_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = ["<|endoftext|> İstanbul ΣΑΣ", "don't I'LL x's 12３", "á ́b", "a" * 5000, "=-" * 900, "漢字" * 300, " \n  \n x ", "🙂👍🏽" * 40]


def longest_repeat_cover(words, least):
    """Words in repeated strings of at least ``least`` words, and the longest repeat, by brute force."""
    covered, longest = set(), 0
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            n = 0
            while i != j and i + n < len(words) and j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
        if best >= least:
            covered |= set(range(i, i + best))
            longest = max(longest, best)
    return len(covered), longest


def test_repetition_measures(spark):
    lines = "red green blue\n\n \nred green blue\nred green blue \n<a> & *"
    rows = made_up_texts(3) + [(1000, lines, None, None, 1), (1001, "w " * 400, None, None, 1)]
    found = {r.doc_id: r for r in apply_repetition_rules(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_words", "kept")).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words, r = re.findall(WORD, text or ""), found[i]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for d in range(3)}
        worded = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(worded) - len(set(worded)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        if len(words) < 250:
            assert (r.covered_words, r.longest_repeat) == longest_repeat_cover(words, 10)
        assert r.kept == (not r.base_failed and r.covered_words <= 0.3 * len(words) and r.longest_repeat <= 0.3 * len(words))


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = tree_bpe.read_ranks(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=tree_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = made_up_texts(4) + [(2000 + i, t, None, None, 1) for i, t in enumerate(ODD_TEXTS)]
    found = tree_bpe.decode_texts(tree_bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), ranks), ranks).collect()
    texts = {i: t or "" for i, t, *_ in rows}
    assert len(found) == len(rows)
    for r in found:
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_joined_halves_are_the_encoding_of_the_whole(spark):
    ranks = tree_bpe.read_ranks(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    encoder = tree_bpe.TreeEncoder(ranks)
    for text in ("aaaaaaa", "abababa", "nationalisation", "漢字漢字", "the"):
        data = text.encode()
        whole = encoder.merge(data)
        assert whole == encoder._merge_long(data) == encoder.leaf(text)
        for cut in range(1, len(data)):
            assert encoder.join(encoder.merge(data[:cut]), encoder.merge(data[cut:])) == whole


def test_packing_places_every_piece_once(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = made_up_texts(6) + [(3000 + i, t, None, None, 1) for i, t in enumerate(ODD_TEXTS)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), path, 128).collect()
    whole = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    sequences, back = {}, {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == 128 * r.piece == len(back.get(r.doc_id, [])) and r.length == len(ids)
        back[r.doc_id] = back.get(r.doc_id, []) + ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert back == whole
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    least = max(sum(r.length for r in found) / 128, sum(r.length > 64 for r in found))
    assert len(sequences) <= 1.02 * least + 1
    assert zlib.crc32(found[0].ids) == spark.createDataFrame([(found[0].ids,)], "ids binary").select(F.crc32("ids")).first()[0]


def test_packing_of_one_length_and_of_nothing(spark):
    plan = plan_packing(np.bincount([60] * 7, minlength=129), 128)
    assert plan.length.tolist() == [60] * len(plan.length) and plan.sequence.max() <= 3
    empty = spark.createDataFrame([], "doc_id long, piece int, length long")
    assert assign_sequences(empty, 128).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    net = language_id.ByteNetwork(["a", "b"], *(rng.standard_normal(s) * 0.5 for s in ((2, 256, 9), (2, 3, 9), (6, 2), (2,))))
    text, label, inside = rng.integers(0, 5, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0]), np.ones((6, 4))
    _, found = language_id.gradients(net, text, label, inside)
    for weights, slope in zip(net.arrays(), found, strict=True):
        at = tuple(min(s - 1, 1) for s in weights.shape)
        kept, losses = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = kept + step
            losses.append(language_id.gradients(net, text, label, inside)[0])
        weights[at] = kept
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slope[at], abs=2e-3)


def test_languages_of_held_out_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    net = language_id.fit_language_model(docs.filter("doc_id % 4 <> 2"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "en"), (-3, "12 !?", "en")], docs.schema)
    found = language_id.identify_languages(docs.filter("doc_id % 4 = 2").union(odd), net).collect()
    right = [r.lang_pred == r.rest.lang for r in found if r.doc_id >= 0]
    assert sum(right) > 0.97 * len(right)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id < 0} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.fit_language_model(odd) is None
    assert {r.lang_pred for r in language_id.identify_languages(docs.limit(3), None).collect()} == {"und"}


def test_a_rare_language_is_learned(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    letters = np.array(list("αβγδεζηθικλμνξοπρστυφχψω"))
    rng = np.random.default_rng(5)
    rare = [(10**6 + i, " ".join("".join(rng.choice(letters, 6)) for _ in range(60)), "el") for i in range(60)]  # made-up words
    named = spark.createDataFrame(rare, docs.schema)
    net = language_id.fit_language_model(docs.union(named.filter("doc_id % 20 = 0")), sample=40)
    found = language_id.identify_languages(named.filter("doc_id % 20 <> 0"), net).collect()
    assert sum(r.lang_pred == "el" for r in found) == len(found) == 57


def test_every_language_has_a_share():
    shares = language_id.language_shares({"a": 10**9, "b": 10**6, "c": 1000, "d": 5}, 3000)
    assert shares == {"a": 999, "b": 998, "c": 998, "d": 5}
    assert min(language_id.language_shares({str(i): 10**6 for i in range(500)}, 3000).values()) == language_id.LEAST_TEXTS


def test_ordinary_words_are_encoded_by_halves(spark, monkeypatch):
    encoder = tree_bpe.TreeEncoder(tree_bpe.read_ranks(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken"))
    leaf, seen = encoder.leaf, []
    monkeypatch.setattr(encoder, "leaf", lambda text: seen.append(text) or leaf(text))
    for word in (" nationalisation", " straightforward", " Überraschung", "12345678", "      "):
        assert np.frombuffer(encoder[word], "<i4").tolist() == leaf(word)
    assert max(map(len, seen)) <= tree_bpe.LEAF < 5 and len(seen) > 10
