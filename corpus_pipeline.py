"""From raw documents to packed training sequences, one written table for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm import mixing, packing, quality, secrets, shingle_join
from dwell.llm.tables import table, written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.good_documents(docs, quality.train_quality(docs, table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return shingle_join.one_of_each(docs, 5, 80)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that kinds, languages and sources weigh alike."""
    return mixing.mixed(docs, [mixing.text_kind(), F.col("lang"), F.col("source")], tokens=packing.token_count()).drop("epoch")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 1024 tokens."""
    return packing.pack(packing.tokenized_pieces(docs, 1024), 1024)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", remove_secrets),
    ("mixing to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, starting from the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
