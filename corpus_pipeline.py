"""Turns a table of documents into packed training sequences.

Each stage takes (spark, docs, tables_root) and returns what the next one reads.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.jaccard_join import near_duplicate_classes
from fundlens.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from fundlens.llm.pattern_packing import assign_sequences
from fundlens.llm.repetition_rules import apply_repetition_rules
from fundlens.llm.substring_dedup import remove_repeated_passages
from fundlens.llm.token_pieces import tokenize_pieces
from fundlens.session import scratch_path

LEAST_LANGUAGE_SCORE = 0.5
SEQUENCE_TOKENS = 2048


def _row_hash(docs: DataFrame) -> Column:
    """A fingerprint of all columns of a row, nulls told from empty values."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents in a language the network can tell; it learns from the labelled ones."""
    found = identify_languages(docs, fit_language_model(docs.select("text", "lang")), keep_text=True)
    known = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select("doc_id", "rest.*").select(docs.columns)


def keep_varied_texts(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    return apply_repetition_rules(docs, keep_text=True).filter("kept").select("doc_id", "rest.*").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """One row of each class of near duplicates: 80 per cent of five-word shingles in common.

    The smallest doc_id stays; a row without one stays if no row of its class has any.
    Rows are told apart by all their columns, so texts may share a doc_id or lack it,
    and of equal rows one stays.
    """
    keyed = docs.select(_row_hash(docs).alias("key"), F.struct("*").alias("doc"))
    classes = near_duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "doc.text"), size=5, percent=80)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    first = (keyed.select("key", "doc.doc_id").distinct().join(classes.select(F.col("doc_id").alias("key"), "component_id").distinct(), "key")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.key").checkpoint())
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents without passages of 20 or more words that occur earlier; one left without words goes.

    A passage stays in the document with the smallest doc_id.  Rows that lack a doc_id or
    share it are documents of their own; equal rows count as one and keep the same text.
    """
    others = F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("doc")
    shared = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("shared"), F.lit(True).alias("found"))
    if shared.isEmpty():
        keyed = docs.select("doc_id", "text", others)
    else:
        marked = docs.select("text", others, _row_hash(docs).alias("hash")).join(shared, F.col("doc.doc_id").eqNullSafe(F.col("shared")), "left")
        keyed = marked.select(F.when(F.col("found"), F.col("hash")).otherwise(F.col("doc.doc_id")).alias("doc_id"), "text", "doc")
    cut = remove_repeated_passages(keyed).filter("n_removed = 0 or n_removed < n_words").select("text", "rest.doc.*")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Token ids of every document with their place in sequences of 2,048 tokens.

    ``row`` numbers the documents, so that those with one doc_id can be told apart.  The
    ids are stored before the pieces are placed, for which their lengths are enough.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.col("doc_id").alias("own_id"))
    stored = scratch_path(spark, "corpus-pieces")
    tokenize_pieces(numbered, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), SEQUENCE_TOKENS).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    places = assign_sequences(pieces.select("doc_id", "piece", "length"), SEQUENCE_TOKENS).drop("length")
    return pieces.join(places, ["doc_id", "piece"]).select(
        F.col("rest.own_id").alias("doc_id"), F.col("doc_id").alias("row"), "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_varied_texts),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
