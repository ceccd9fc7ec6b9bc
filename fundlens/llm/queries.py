"""The operators applied to whole tables, each with the settings used in production.

Every function takes (spark, tables_root) and returns one row per input row or
piece, with digests instead of texts where those would be large.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (embedding_dedup, embedding_whitening, importance_resampling, language_id, personal_data,
                          repetition_rules, substring_dedup, suffix_dedup, tree_bpe)
from fundlens.llm.pattern_packing import assign_sequences
from fundlens.llm.token_pieces import tokenize_pieces


def read(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root}/{name}.parquet")


def joined_words(text: Column) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """What removal of 20-word passages that occur earlier leaves of each document."""
    kept = substring_dedup.remove_repeated_passages(read(spark, tables_root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(joined_words(F.col("text")), 256).alias("kept_sha256"))


def repetition_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Repetition measures of each document and whether it is kept."""
    return repetition_rules.apply_repetition_rules(read(spark, tables_root, "documents").select("doc_id", "text")).drop("rest")


def repeated_strings(spark: SparkSession, tables_root: str) -> DataFrame:
    """What removal of 400-byte strings that occur twice leaves of each document."""
    kept = suffix_dedup.remove_repeated_strings(read(spark, tables_root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, tables_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = tree_bpe.read_ranks(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")
    encoded = tree_bpe.encode_texts(read(spark, tables_root, "documents").select("doc_id", "text"), ranks).drop("rest")
    return tree_bpe.decode_texts(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenize_pieces(read(spark, tables_root, "documents").select("doc_id", "text"), f"{folder}/word_bpe_49k.json", 2048)
    return assign_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)


def near_duplicate_vectors(spark: SparkSession, tables_root: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.93 within a label."""
    return embedding_dedup.near_duplicate_vectors(read(spark, tables_root, "embeddings"))


def document_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from training."""
    docs = read(spark, tables_root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = language_id.fit_language_model(docs.filter(~held_out).select("text", "lang"))
    return language_id.identify_languages(docs.select("doc_id", "text"), net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_like_benchmark(spark: SparkSession, tables_root: str) -> DataFrame:
    """Weight and score of each document, and its rank if it is among the tenth drawn for resembling ``benchmark``."""
    return importance_resampling.resample_towards(read(spark, tables_root, "documents"), read(spark, tables_root, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_root: str) -> DataFrame:
    """Personal data in each document: how many strings have its form, their digest, and all spans found."""
    found = personal_data.find_personal_data(read(spark, tables_root, "documents"))
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(of_kind(i).alias(f"n_{name}") for i, name in enumerate(personal_data.FORMS)),
                        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_list(F.array_sort(F.concat("base", "added"))).alias("spans"))


def whitened_vectors(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 32 strongest components of each embedding; a deviation beyond 64 bits is null here."""
    found = embedding_whitening.whiten_vectors(read(spark, tables_root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
