"""Periodic runs, shared lines and spelling variants against brute force on small texts made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cellfeed.llm import common_lines, spelling
from cellfeed.llm.periodic_runs import find_runs, periodic_runs, without_repeats

BLANK = " \t\n\r\x0b\x0c"
SMALL_LETTERS = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def runs_by_period(words, min_length, min_exponent):
    spans = {}
    for period in range(1, len(words) // min_exponent + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for k, s in enumerate(same):
            if not s:
                if k > start and k + period - start >= max(min_length, min_exponent * period):
                    spans.setdefault((start, k + period), period)
                start = k + 1
    return sorted((a, b - a, p) for (a, b), p in spans.items())


def test_runs_equal_brute_force():
    pick, found = random.Random(4), 0
    for _ in range(3000):
        words = [pick.choice("abc"[: pick.randrange(1, 4)]) for _ in range(pick.randrange(50))]
        if words and pick.random() < 0.5:
            a, p = pick.randrange(len(words)), pick.randrange(1, 9)
            words = words[:a] + (words[a : a + p] * len(words))[: len(words) - a]
        for limits in ((24, 3), (6, 3), (4, 2), (9, 4)):
            expected = runs_by_period(words, *limits)
            assert find_runs(words, *limits) == expected, (words, limits)
            found += len(expected)
    assert found > 1000


def test_periodic_texts(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in periodic_runs(odd_docs.where("doc_id is not null and doc_id <> 5")).collect()}
    assert [tuple(r) for r in rows[11].runs] == [(0, 20_000, 1)] and rows[11].collapsed == "word"
    assert rows[0].runs == [] and rows[0].collapsed == "" and rows[9].collapsed == "a b c d"
    assert periodic_runs(odd_docs).count() == odd_docs.count() and periodic_runs(no_docs).count() == 0
    words = "so it goes on and on and on and on and".split()
    assert without_repeats(words, find_runs(words, 6, 3)) == ["so", "it", "goes", "on", "and"]


def line_key(line):
    return line.strip(BLANK).translate(SMALL_LETTERS)


@pytest.mark.parametrize("bits", [1 << 20, 64])  # the second filter is full and lets every line through
def test_shared_lines_equal_brute_force(spark, bits):
    pick = random.Random(bits)
    lines = ["", " ", "Hi", "hi\t", " HI", "ÄB", "äb", "\x0bÄb\r", " hi"] + [f"line {k}" for k in range(40)]
    docs = {k: "\n".join(pick.choice(lines) for _ in range(pick.randrange(8))) for k in range(90)} | {90: None}
    n = Counter(key for t in docs.values() for key in {*map(line_key, (t or "").split("\n"))})
    for least, chars, first in ((5, 1, False), (2, 3, True)):
        df = spark.createDataFrame([*docs.items()], "doc_id long, text string").repartition(5)
        found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in common_lines.without_shared_lines(df, least, chars, first, bits).collect()}
        expected, seen = {}, set()
        for doc_id, text in docs.items():
            own, kept = (text or "").split("\n"), []
            for line in own:
                key = line_key(line)
                if len(key) < chars or n[key] < least or (first and key not in seen):
                    kept.append(line)
                if len(key) >= chars:
                    seen.add(key)
            expected[doc_id] = "\n".join(kept), len(own), len(own) - len(kept)
        assert found == expected


def test_shared_lines_of_odd_texts(odd_docs, no_docs):
    found = common_lines.without_shared_lines(odd_docs, min_documents=2)
    assert found.count() == odd_docs.count()
    assert {r.text for r in found.where("doc_id = 5").collect()} == {""}  # repeated rows share their line
    assert common_lines.without_shared_lines(no_docs).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_equal_brute_force(spark):
    pick = random.Random(8)
    words = ["".join(pick.choice("abéß") for _ in range(pick.randrange(4, 8))) for _ in range(300)] + ["Berlin", "berlin", "berln", "bärlin"]
    texts = [" ".join(pick.choices(words, [1 / (k + 1) for k in range(len(words))], k=60)) + "1berlin2berln_" for _ in range(60)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    n = Counter(w.translate(SMALL_LETTERS) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert any(form[form[w]] for w in n if form[w])


def test_near_words_share_a_signature():
    pick = random.Random(9)
    for _ in range(2000):
        word = "".join(pick.choice("abcdeé") for _ in range(pick.randrange(5, 12)))
        k, letter = pick.randrange(len(word)), pick.choice("abxé")
        for other in (word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]):
            assert {*spelling.signatures(word)} & {*spelling.signatures(other)}


def test_variants_of_odd_texts(odd_docs, no_docs):
    assert [tuple(r) for r in spelling.spelling_variants(odd_docs, min_count=1).where("n > 1").collect()] == []
    assert spelling.spelling_variants(no_docs).count() == 0
