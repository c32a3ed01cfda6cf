"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes every stage's result to a folder of its own and reads it back, so a
stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellfeed.llm import language, mixing, personal_data, queries, simhash, unigram
from cellfeed.workspace import stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    return language.in_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, size=3, radius=3)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mixture of all sources takes them."""
    return mixing.mix_sources(docs, mixing.Target(repeats=1.25))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the documents."""
    return unigram.encode_texts(docs, queries.tokenizer_file(queries.PIECES))


STAGES = [
    ("language", known_languages),
    ("near-duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("mixture", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table below ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
