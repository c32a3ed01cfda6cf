"""Exact search and quotation linking."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from cellfeed.llm import maxscore, queries, quotes


def test_nearest_vectors_equals_all_scores(spark):
    """Components count in whole 1/1024ths, rounded down; vectors with odd components take no part."""
    pick, nan, path = np.random.default_rng(5), float("nan"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = {k: (pick.normal(size=8) / 3).astype("f4").tolist() for k in range(450)}
    odd = {450: None, 500: [nan] * 8, 600: [1.0, None] * 4, 460: [float("inf")] * 8}
    rows = spark.createDataFrame([*data.items(), *odd.items()], "vec_id long, embedding array<float>")
    rows.write.parquet(f"{path}/embeddings.parquet")
    whole = np.floor(np.array([*data.values()]) * 1024).astype(int)
    expected = []
    for q in range(0, 450, 100):
        scores = whole @ whole[q]
        order = [k for k in sorted(range(450), key=lambda k: (-scores[k], k)) if k != q][:10]
        expected += [(q, r + 1, k, scores[k]) for r, k in enumerate(order)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, path).collect())) == expected


@pytest.mark.parametrize("large", [3, 2**28])
def test_search_equals_all_scores(spark, monkeypatch, large):
    for name, size in {"SHARD": 30, "VECTORS": 3000, "QUERIES": 96}.items():
        monkeypatch.setattr(maxscore, name, size)
    pick = np.random.default_rng(large)
    data = {k: pick.integers(-large, large, 12 if k % 9 else 7).tolist() for k in range(700)}
    vectors = spark.createDataFrame([*data.items(), *list(data.items())[:60], (None, [1]), (900, None), (901, [None, 1])], "id long, terms array<long>")
    found = maxscore.search(vectors, vectors.where("id % 50 = 0"), k=5).collect()
    expected = []
    for q in range(0, 700, 50):
        score = {k: sum(a * b for a, b in zip(data[q], v)) for k, v in data.items() if k != q}
        expected += [(q, r + 1, k, score[k]) for r, k in enumerate(sorted(score, key=lambda k: (-score[k], k))[:5])]
    assert sorted(map(tuple, found)) == expected
    assert maxscore.search(vectors, vectors.where("id < 0")).count() == 0
    assert maxscore.search(vectors.where("id < 0"), vectors).count() == 0


def test_replies_are_ordered_without_quotations(spark):
    # A made-up conversation.
    rows = [
        (1, 0, "user", "How do I boil rice?\nIt burns."),
        (1, 1, "assistant", "> How do I boil  RICE?\n> It burns.\nUse more water."),
        (1, 2, "user", "Unrelated: > is no mark here."),
        (1, 3, "user", "> > It burns.\n> Use more water.\nHow much?"),
        (1, 4, "user", "> Never written here\nHello"),
        (2, 0, "user", None), (2, 0, "user", None), (2, 1, None, ""), (None, None, None, "> It burns."),
    ]
    found = quotes.reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(rows)
    one = sorted((r.thread, r.depth, r.turn, r.reply_to, r.n_quoted, r.text) for r in found if r.conv_id == 1 and r.reply_to is not None)
    assert one == [(0, 1, 1, 0, 1, "Use more water."), (0, 2, 3, 1, 2, "How much?")]
    rest = {r.turn: r.text for r in found if r.conv_id == 1 and r.reply_to is None}
    assert rest == {0: rows[0][3], 2: rows[2][3], 4: rows[4][3]}  # what nobody wrote before is no quotation


def test_own_lines_behind_marks_stay(spark, odd_docs):
    # A made-up conversation with shell prompts and a quotation that nobody wrote.
    rows = [
        (0, "user", "It says:\n>>> print(1)\n1\n> dir"),
        (1, "assistant", "> 1\nThat is right.\n>>> exit()"),
        (2, "user", "> Never written here.\n>\n> That is right.\n\nThanks"),
        (3, "user", "long " * 200_000 + "\n> Thanks"),
    ]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.turn: (r.reply_to, r.text) for r in quotes.reply_order(spark.createDataFrame([(1, *r) for r in rows], schema)).collect()}
    assert found[0] == (None, rows[0][2])
    assert found[1] == (0, "That is right.\n>>> exit()")
    assert found[2] == (1, "> Never written here.\n>\n\nThanks")
    assert found[3] == (2, "long " * 200_000)
    assert quotes.reply_order(spark.createDataFrame([], schema)).count() == 0


def test_parts_of_messages_are_linked(spark):
    # A made-up conversation.
    rows = [
        (0, "Yes."),
        (1, "Wash the rice.\nAdd water.\nBoil it.\nLet it rest."),
        (2, "Yes.\n\nUse a heavy pot\nwith a lid.\n\nStir once."),
        (3, "> Add water.\n> Boil it.\nHow long?"),
        (4, "> Yes.\n>\n> Use a heavy pot\n> with a lid.\n>\n> Stir once.\nWhich pot?"),
        (5, "> add water. Boil\n> it. Let it\n> rest.\nDone."),
        (6, "> Use a heavy pot\n> with a lid.\n>\n> Never written\nMine has none."),
        (7, "> Boil it.\n> Which pot?\nBoth."),
    ]
    messages = spark.createDataFrame([(9, k, "user", t) for k, t in rows], "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.reply_to, r.n_quoted) for r in quotes.reply_order(messages).collect()}
    assert found == {0: (None, 0), 1: (None, 0), 2: (None, 0), 3: (1, 1), 4: (2, 1), 5: (1, 1), 6: (2, 1), 7: (4, 2)}


def test_runs_of_lines():
    text = "a b\n\nc\n d  E\nf"
    every = {quotes.digest(w) for w in ("a b", "c", "d e", "f", "a b c", "c d e", "d e f", "a b c d e", "c d e f", "a b c d e f")}
    assert quotes.runs(text, set(range(100))) == every
    assert quotes.runs(text, {5}) == {quotes.digest(w) for w in ("a b c", "c d e", "d e f")}


def test_passages_by_level():
    assert quotes.passages("> a\n> > b\n> > c\n>\n> d\nown") == ("own", [(1, "a"), (2, "b\nc"), (1, "d")])
