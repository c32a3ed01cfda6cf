"""The corpus operators over a folder of tables: each function takes (spark, data_dir).

Tables read: documents (doc_id, text, lang, source), labels (doc_id, quality),
embeddings (vec_id, embedding) and conversations (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellfeed.llm import common_lines, id_planes, language, maxscore, mixing, periodic_runs, personal_data, quality, simhash, token_counts, unigram
from cellfeed.llm.tokenizing import read_definition
from cellfeed.workspace import checkpoint_root, new_folder

BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    definition = read_definition(tokenizer_file(BYTE_BPE))
    cache = f"{checkpoint_root(spark)}/cellfeed/token-counts"  # kept from run to run
    return token_counts.count_tokens(table(spark, data_dir, "documents"), definition, cache)


def document_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, read back from the files written."""
    path = new_folder(spark, "token-ids")
    id_planes.write_ids(table(spark, data_dir, "documents"), read_definition(tokenizer_file(BYTE_BPE)), path, end_id=2)
    return id_planes.read_ids(spark, path)


def restored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text decoded again from its stored token ids, and whether it equals the original."""
    definition = read_definition(tokenizer_file(BYTE_BPE))
    return id_planes.restore_texts(table(spark, data_dir, "documents"), definition, new_folder(spark, "token-ids"), end_id=2)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), size=3, radius=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    training = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    return language.identify_languages(table(spark, data_dir, "documents"), training)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind, and all spans."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors most like each hundredth one, by the inner product of components in 1/1024ths."""
    rows = table(spark, data_dir, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = float('inf'))"
    )
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.select(F.col("vec_id").alias("id"), terms.alias("terms"))
    return maxscore.search(vectors, vectors.where("id % 100 = 0"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return unigram.encode_texts(table(spark, data_dir, "documents"), tokenizer_file(PIECES))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture of all sources, as even as it gets while none repeats more than 1.25 times."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.ordered_mixture(docs, mixing.Target(repeats=1.25))
    return mixed.select("row.doc_id", "row.source", "pass", "position", F.octet_length("row.text").alias("n_bytes"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document's words: their number, the one with the most periods, and digests.

    The digests are those of all runs, and of the text with one period of each.
    """
    found = periodic_runs.periodic_runs(docs)
    # Runs are in order, so the first of several with equally many periods stays.
    more = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    best = F.reduce("runs", F.get("runs", F.lit(0)), more)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them ten or more documents share, and a digest of the others."""
    kept = common_lines.without_shared_lines(table(spark, data_dir, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
