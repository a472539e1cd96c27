"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm import (embedding_links, line_dedup, mixing, packing, pii, quality, resampling, secrets, shingle_join, substrings,
                       topk, toxicity)
from dwell.llm.tables import table, written


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return packing.packed_digests(table(spark, tables_dir, "documents"), 1024)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good text."""
    return quality.quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to train on, how often, for equal weights of kinds, languages and sources."""
    # texts are tokenized once; after that their hashes are enough to tell rows apart
    sizes = written(table(spark, tables_dir, "documents").select(
        "doc_id", F.xxhash64("text").alias("text"), mixing.text_kind().alias("domain"), "lang", "source", packing.token_count().alias("tokens")), "sizes")
    return (mixing.mixed(sizes, [F.col("domain"), F.col("lang"), F.col("source")], tokens=F.col("tokens"))
            .select("doc_id", "domain", "lang", "source", "epoch", "tokens"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_links.near_duplicates(table(spark, tables_dir, "embeddings"), 0.9)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    return secrets.secret_report(table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    return substrings.repeat_report(table(spark, tables_dir, "documents"), 50)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that give it away."""
    return pii.personal_data_report(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return shingle_join.near_duplicates(table(spark, tables_dir, "documents"), 3, 90)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return topk.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents whose words are most like those of the benchmark texts, by chance and weight."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), 1, 10000, 10, 20, "2024")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents hold."""
    return line_dedup.line_report(table(spark, tables_dir, "documents"), 10)
