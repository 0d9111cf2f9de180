"""Queries that run the text operators with standard parameters on the tables in a data directory.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text) and `pages` (page_id, url, html). Tokenizer files are loaded from `tokenizer_dir`, which
defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size, sort_array

from carelake.llm.byte_bpe import BytePairEncoding
from carelake.llm.columns import with_struct_fields
from carelake.llm.decontamination import find_contamination
from carelake.llm.quality_classifier import SubwordClassifier, score_quality
from carelake.llm.quality_rules import apply_quality_rules
from carelake.llm.simhash import near_duplicate_groups
from carelake.llm.token_counts import UnigramCounter, with_token_counts
from carelake.llm.toxicity import ToxicityModel, score_toxicity
from carelake.llm.training import in_fold
from carelake.sources.data_folder import table_path

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# Labels held out from each classifier's training for evaluation: (number of folds, fold index).
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether it is in the holdout set."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold("doc_id", *QUALITY_HOLDOUT))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokens = byte_pair_encoding(tokenizer_dir).encode(
        "text", packed=True, round_trip=True
    )
    return with_struct_fields(read_table(spark, data_dir, "documents"), tokens).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted toxicity and whether it is in the holdout set."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold("doc_id", *TOXICITY_HOLDOUT)
    model = ToxicityModel.train(documents, labels.filter(~is_held_out))
    return _select_predictions(score_toxicity(documents, model), is_held_out)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the number of tokens in each document's optimal unigram segmentation."""
    counter = UnigramCounter.from_sentencepiece(
        _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    token_counts = with_token_counts(read_table(spark, data_dir, "documents"), counter)
    return token_counts.select("doc_id", "n_tokens")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(documents).drop("text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return SubwordClassifier.train(
        documents, labels.filter(~in_fold("doc_id", *QUALITY_HOLDOUT))
    )


def byte_pair_encoding(tokenizer_dir: str | None = None) -> BytePairEncoding:
    return BytePairEncoding.from_file(
        _resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
