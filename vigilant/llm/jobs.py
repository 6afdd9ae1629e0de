"""Corpus jobs over the tables of one folder, with production settings.

Each takes (spark, tables_dir) and returns its operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilant.llm import (best_two_fit, chat_format, decontamination, line_dedup, near_duplicates, packing,
                          quality_model, quality_rules, token_counts, toxicity, url_filter)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has already."""
    return line_dedup.cut_repeated_lines(read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return url_filter.judge(read(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.group_documents(read(spark, tables_dir, "documents"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the rules' verdict for every document."""
    return quality_rules.judge(read(spark, tables_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of every conversation, read back from its formatted text."""
    return chat_format.digest_conversations(
        chat_format.format_messages(chat_format.text_messages(conversations)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learnt quality score for every document."""
    return quality_model.score_quality(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontamination.find_passages(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack(read(spark, tables_dir, "documents"))


def fewest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in as few sequences of 1,024 tokens as can be."""
    return best_two_fit.pack(read(spark, tables_dir, "documents"))
