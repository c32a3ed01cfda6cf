"""The corpus pipeline: odd rows in every stage, and a whole run over made-up documents."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellfeed.llm import unigram
from cellfeed.llm.queries import PIECES, tokenizer_file

# Names that the operators give to columns of their own.
TAKEN = ["row", "l", "g", "of", "own", "taken", "copies", "node", "root", "spans", "component_id", "held_out", "token_ids"]


@pytest.fixture(scope="module")
def wide_docs(odd_docs):
    return odd_docs.withColumns({"n_chars": F.length("text").cast("long")} | {c: F.lit(c) for c in TAKEN})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, wide_docs, name, stage):
    found = stage(spark, wide_docs, "")
    known = {r.doc_id for r in wide_docs.select("doc_id").collect()}
    assert {r.doc_id for r in found.select("doc_id").collect()} <= known
    last = name == corpus_pipeline.STAGES[-1][0]
    assert last or found.schema.simpleString() == wide_docs.schema.simpleString()
    nothing = stage(spark, wide_docs.where("doc_id < 0"), "")
    assert nothing.count() == 0 and nothing.columns == found.columns


def test_a_whole_run(spark, sf):
    """Copies go, personal data is masked, and the other texts come through whole."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.read.parquet(f"{sf}/documents.parquet").where("lang is not null and n_chars > 400")
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    # A made-up address in every text.
    both = docs.unionByName(copies).withColumn("text", F.concat("text", F.lit(" Write to nobody@example.org today.")))
    both.write.parquet(f"{folder}/documents.parquet")
    coded = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in unigram.decode_texts(coded, tokenizer_file(PIECES)).collect()}
    ending = " Write to [email] today."
    assert texts and max(texts) < 1_000_000 and all(t.endswith(ending) for t in texts.values())
    plain = {r.doc_id: r.text for r in docs.where(~F.col("text").rlike("[0-9@]")).collect() if r.doc_id in texts}
    assert plain and all(texts[k] == t + ending for k, t in plain.items())
