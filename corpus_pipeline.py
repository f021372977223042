"""Prepare a document table for training: from raw documents to packed sequences.

Every stage takes the documents that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.language import keep_identified, learn_dictionaries
from logweave.llm.packing import packed_pieces
from logweave.llm.shared import stored
from logweave.llm.simhash import keep_one_per_group
from logweave.llm.toxicity import keep_clean, learn_toxicity


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is not clear."""
    return keep_identified(docs, learn_dictionaries(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the ``labels`` table."""
    return keep_clean(docs, learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
