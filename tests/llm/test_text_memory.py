"""Texts reach a Python step once and are read in small slices, and pairs are not gathered, so a task's memory stays low."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from fundlens.llm.language_id import identify_languages
from fundlens.llm.repetition_rules import apply_repetition_rules, measure
from fundlens.llm.texts import slices, utf8


def test_measuring_a_large_batch_takes_little_memory():
    """Made-up texts of 16 MB in all; the batch itself is not counted."""
    text = " ".join(f"word{i}" for i in range(300))
    batch = pa.record_batch({"text": pa.array([f"{text} {i}" for i in range((16 << 20) // len(text))])})
    tracemalloc.start()
    found = sum(measure(*utf8(part.column("text")), 10)["n_words"].sum() for part in slices([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 301 * batch.num_rows
    assert peak < 60 << 20


@pytest.mark.parametrize("step", [lambda docs: identify_languages(docs, None, keep_text=True), lambda docs: apply_repetition_rules(docs, keep_text=True)],
                         ids=["language", "repetition"])
def test_a_returned_text_is_sent_once_and_keeps_its_place(spark, step):
    """The texts are made up."""
    rows = [("a", 1, "one two", "x"), ("b", 2, None, None), (None, 3, "", "z")]
    for columns in ("lang string, doc_id long, text string, `a.b` string", "lang string, doc_id long, text binary, `a.b` string"):
        values = [(a, i, t if "binary" not in columns or t is None else bytearray(t.encode()), b) for a, i, t, b in rows]
        docs = spark.createDataFrame(values, columns)
        found = step(docs)
        assert found.select("doc_id", "rest.*").select("lang", "doc_id", "text", "`a.b`").dtypes == docs.dtypes
        assert found.schema["rest"].dataType.names == ["lang", "text", "a.b"]
        assert sorted(tuple(r) for r in found.select("doc_id", "rest.*").collect()) == sorted((i, a, t, b) for a, i, t, b in values)
        sent = found._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[-1].splitlines()[1]
        assert "text#" in sent and " text, text#" not in sent
