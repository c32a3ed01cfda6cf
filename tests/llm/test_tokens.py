"""Token counts, token-id files and piece ids against the libraries."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from cellfeed.llm import id_planes, token_counts, unigram
from cellfeed.llm.queries import BYTE_BPE, PIECES, tokenizer_file
from cellfeed.llm.tokenizing import TextEncoder, read_definition
from tests.llm.conftest import ODD_TEXTS

DEFINITION = read_definition(tokenizer_file(BYTE_BPE))
LIBRARY = Tokenizer.from_str(DEFINITION)
TEXTS = [t or "" for t in ODD_TEXTS] + [
    "x..y a.,b . a .a , é. 3.5, don't.x", "a 　b\xa0c   d", "an <|endoftext|> inside", "\x1c a \x1f", "'s 's it's",
]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def ids_of(texts):
    return [x.ids for x in LIBRARY.encode_batch(texts, add_special_tokens=False)]


def test_pieces_give_the_librarys_ids():
    found = []
    for ids, sizes in TextEncoder(DEFINITION).encode(pa.array(TEXTS)):
        found += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == ids_of(TEXTS)


def test_counts_come_from_the_cache(spark, odd_docs, no_docs):
    cache = scratch()
    rows = odd_docs.select("doc_id", "text").collect()
    expected = sorted((str(r.doc_id), len((r.text or "").encode()), len(n)) for r, n in zip(rows, ids_of([r.text or "" for r in rows])))
    for _ in range(2):  # the second run encodes nothing
        found = token_counts.count_tokens(odd_docs, DEFINITION, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
        assert all(r.over_limit == (r.n_tokens > 1024) for r in found)
        assert spark.read.parquet(cache).distinct().count() == len({r.text or "" for r in rows})
    assert token_counts.count_tokens(no_docs, DEFINITION, scratch()).count() == 0


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 2**32, 150_001, dtype=np.uint32)
    data = id_planes.pack(ids, bits)
    assert (id_planes.unpack(data) == ids).all()
    assert (id_planes.unpack(data, 65_000, 140_000) == ids[65_000:140_000]).all()
    assert not len(id_planes.unpack(id_planes.pack(ids[:0], bits)))


def test_id_files(spark, odd_docs, no_docs):
    path = scratch()
    id_planes.write_ids(odd_docs, DEFINITION, path, end_id=2)
    rows = sorted(odd_docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id))
    at, expected = 0, []
    for r, ids in zip(rows, ids_of([r.text or "" for r in rows])):
        data = np.array([*ids, 2], "<u4").tobytes()
        expected.append((str(r.doc_id), at, len(ids) + 1, zlib.crc32(data)))
        at += len(ids) + 1
    assert sorted((str(r[0]), *r[1:]) for r in id_planes.read_ids(spark, path).collect()) == sorted(expected)
    id_planes.write_ids(no_docs, DEFINITION, empty := scratch(), end_id=2)
    assert id_planes.read_ids(spark, empty).count() == 0


def test_texts_come_back_from_id_files(spark, odd_docs, no_docs):
    path, known = scratch(), odd_docs.where("text is not null")
    special = spark.createDataFrame([(100 + k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    id_planes.write_ids(known.select("doc_id", "text").unionByName(special), DEFINITION, path, end_id=2)
    expected = [(r.doc_id, r.text) for r in [*known.collect(), *special.collect()]]
    assert sorted(map(tuple, id_planes.read_texts(spark, path, DEFINITION).collect()), key=repr) == sorted(expected, key=repr)
    once = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    back = id_planes.restore_texts(once, DEFINITION, scratch(), end_id=2).collect()
    assert {(r.doc_id, r.text, r.same) for r in back} == {(r.doc_id, r.text, True) for r in once.collect()}
    assert id_planes.restore_texts(no_docs, DEFINITION, scratch(), end_id=2).count() == 0


def test_a_models_normaliser_is_applied(spark):
    made, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_file(PIECES), "rb") as f:
        made.ParseFromString(f.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    made.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    made.normalizer_spec.remove_extra_whitespaces = True
    path = scratch()
    with open(path, "wb") as f:
        f.write(made.SerializeToString())
    texts = ["  ﬁve  Ⅷ ½ ", "ｆｕｌｌ width", "", "plain words", "a\tb\nc"]
    clean = ["five VIII 1⁄2", "full width", "", "plain words", "a b c"]
    ids = lambda ts, model: [r.token_ids for r in unigram.encode_texts(spark.createDataFrame(list(enumerate(ts)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert ids(texts, path) == ids(clean, tokenizer_file(PIECES))


def test_pieces_decode_to_their_texts(spark, odd_docs, no_docs):
    model = tokenizer_file(PIECES)
    coded = unigram.encode_texts(odd_docs, model)
    assert all(r.restored for r in coded.collect())
    texts = {r.doc_id: r.text for r in unigram.decode_texts(coded, model).collect()}
    assert texts == {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert unigram.encode_texts(no_docs, model).count() == 0


def test_viterbi_finds_the_best_segmentation():
    path = tokenizer_file(PIECES)
    model, library = unigram.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    score = dict(zip((library.id_to_piece(int(i)) for i in model.ids), model.scores.tolist()))
    worst = float(model.scores.min()) - 10
    words = ["▁the", "▁internationalisation", "▁erstthing", "%%%", "▁日本x", "▁aaaaaaa", "q"]
    ids, sizes = model.viterbi(words)
    for word, own in zip(words, np.split(ids, np.cumsum(sizes)[:-1])):
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                piece = word[start:end]
                best[end] = max(best[end], best[start] + score.get(piece, worst if end - start == 1 else -np.inf))
        pieces = [library.id_to_piece(int(i)) for i in own]
        covered = sum(score.get(p, 0.0) for p in pieces) + worst * sum(c not in score for c in word)
        assert covered == pytest.approx(best[-1], abs=1e-3), (word, pieces)
