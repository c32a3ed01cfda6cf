"""Token counts of texts, kept in a digest cache so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellfeed.llm.tokenizing import encoder
from cellfeed.workspace import path_exists

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def read_counts(docs: DataFrame, cache: str, version: str) -> DataFrame:
    """digest, n_tokens of every text counted before with this version of the tokenizer."""
    spark = docs.sparkSession
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "digest string, n_tokens long")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, definition: str, cache: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``.

    ``definition`` is a tokenizer's JSON, ``cache`` the folder of the count
    table, which is created if absent and takes the counts of new texts.  The
    key of a count is the digest of the text as the tokenizer is given it
    (null is "", bytes that are no UTF-8 become U+FFFD) with the digest of the
    tokenizer, since nothing else changes a count.

    Only one row for each new digest is encoded: the one with the smallest
    doc_id.  It is found from the keys alone, so texts move at most once, and
    copies of one text spread by their ids.  Rows that repeat whole each give
    a row, and are encoded each.  Other columns are ignored.
    """
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))
    texts = docs.select("doc_id", F.sha2(text, 256).alias("digest"), text.alias("text"))
    keys = docs.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))

    new = keys.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    new = new.join(read_counts(docs, cache, version), "digest", "left_anti").withColumnRenamed("digest", "new_digest")
    chosen = texts.join(
        new, (F.col("digest") == F.col("new_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            sizes = [n for _, n in encode(batch.column("text"))]
            if sizes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest"), pa.array(np.concatenate(sizes))], ["digest", "n_tokens"]
                )

    counted = chosen.select("digest", "text").mapInArrow(count, "digest string, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    # Both sides are exchanged by a key of their own, so Spark can split the rows of a very common text.
    counts = read_counts(docs, cache, version).select(F.unhex("digest").alias("key"), "n_tokens")
    return keys.withColumn("key", F.unhex("digest")).join(counts, "key").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
