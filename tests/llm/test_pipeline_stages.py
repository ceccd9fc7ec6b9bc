"""The stages of the corpus pipeline on rows that lack or repeat a doc_id."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as corpus

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def numbered(name, n=40):
    """A made-up text whose words no other name shares."""
    return " ".join(f"{name}{i}" for i in range(n))


def test_rows_without_an_id_stay_unless_they_copy_another(spark):
    rows = [(None, numbered("a")), (None, numbered("b")), (None, numbered("c")), (7, numbered("c")), (8, numbered("c") + " end"), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)
    found = corpus.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted((i or 0, t or "") for i, t in rows if (i, t) not in (rows[2], rows[4]))


def test_one_row_of_each_class_stays_when_rows_repeat_an_id(spark):
    rows = [(1, numbered("a"), "web")] * 3 + [(2, numbered("a"), "web"), (1, numbered("b"), "web"), (3, numbered("c"), "web"), (3, numbered("c"), "book")]
    docs = spark.createDataFrame([(i, t, "en", source, len(t)) for i, t, source in rows], COLUMNS)
    found = corpus.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, numbered("a")), (1, numbered("b")), (3, numbered("c"))]


@pytest.mark.parametrize("stage", [name for name, _ in corpus.STAGES])
def test_stages_keep_as_many_rows_without_ids(spark, root, stage):
    docs = spark.read.parquet(f"{root}/documents.parquet").filter("doc_id % 8 = 1").dropDuplicates(["text"]).checkpoint()
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    run = dict(corpus.STAGES)[stage]
    with_ids, without = run(spark, docs, root).count(), run(spark, unnamed, root).count()
    # Without ids another copy of a passage may stay, and with it another document.
    assert abs(with_ids - without) <= (0.02 * with_ids if stage == "repeated_passages" else 0) and without > 0


def test_different_texts_with_one_id_come_out_whole(spark, root):
    """The texts are made up; both have words enough for every stage."""
    texts = [" ".join(f"the house number {n} stands near river {n * k} with {n + k} old trees" for n in range(30)) for k in (3, 1000)]
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(1, texts[0]), (1, texts[1] + " " + passage), (2, passage + " " + numbered("z")), (None, numbered("y") + " " + passage)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], COLUMNS).withColumn("row", F.lit("x")).withColumn("key", F.lit("y"))
    kept = corpus.keep_one_of_each_class(spark, docs, root)
    assert kept.columns == docs.columns and {(r.row, r.key) for r in kept.collect()} == {("x", "y")}
    cut = corpus.cut_repeated_passages(spark, kept, root).collect()
    assert len(cut) == 4 and texts[0] in {r.text for r in cut}
    assert sum(passage in r.text for r in cut) == 1
    packed = corpus.pack_sequences(spark, kept, root).collect()
    lengths = {}
    for r in packed:
        lengths[r.doc_id, r.row] = lengths.get((r.doc_id, r.row), 0) + r.length
    assert sorted(str(i) for i, _ in lengths) == ["1", "1", "2", "None"]
