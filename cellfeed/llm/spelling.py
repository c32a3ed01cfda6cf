"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter parts them.
Then their letter multisets, seen as binary vectors over (letter, how many
before it), differ in at most two places.  Each word gets partition-and-
enumerate signatures: the places are dealt into parts, and one signature is
made for every choice of parts that leaves two out, so near words share at
least one.  Spark joins words by equal signatures and verifies the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from cellfeed.llm.batches import strings
from cellfeed.workspace import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
PARTS, DISTANCE = 6, 2
# Letters at the start or end of a word that its signatures also hold.
ENDS = 2
# Distinct words that a task counts before it hands them on.
HELD = 200_000


def count_words(docs: DataFrame, min_chars: int = 5) -> DataFrame:
    """word, n: how often each word of at least ``min_chars`` code points occurs in ``text``, with A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            kept = [w for w in found if len(w) >= min_chars]
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([found[w] for w in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in strings(batch.column("text")):
                found.update(WORD.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(found) > HELD:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=65_536)
def place(letter: str, before: int) -> tuple[int, int]:
    """The part and the random value of one place of the vectors."""
    value = xxhash.xxh64_intdigest(f"{letter}{before}".encode("utf-8", "replace"))
    return value % PARTS, value


def signatures(word: str) -> list[int]:
    """Signed 64-bit signatures, at least one of which any near word shares.

    An edit within the first ENDS letters leaves the last ENDS as they are, if
    both words are at least 2 * ENDS + 1 long, and the other way round.  So each
    signature is made twice: with the word's start, and with its end.
    """
    sums, seen = [0] * PARTS, Counter()
    for letter in word:
        part, value = place(letter, seen[letter])
        sums[part] += value
        seen[letter] += 1
    out = []
    for k, gone in enumerate(combinations(range(PARTS), DISTANCE)):
        rest = sum(s for part, s in enumerate(sums) if part not in gone)
        for end in (f"{k}^{word[:ENDS]}", f"{k}${word[-ENDS:]}"):
            out.append((rest + xxhash.xxh64_intdigest(end.encode("utf-8", "replace"))) % 2**64 - 2**63)
    return out


@F.arrow_udf(T.ArrayType(T.LongType()))
def signatures_of(word: pa.Array) -> pa.Array:
    return pa.array([signatures(w) for w in word.to_pylist()], pa.list_(pa.int64()))


def near_words(words: DataFrame) -> DataFrame:
    """word, near: every pair of distinct words of ``words`` that one edit parts, in both directions.

    Words must have at least 2 * ENDS + 1 code points.
    """
    signed = stored(words.select("word", F.explode(signatures_of("word")).alias("signature")), "word-signatures")
    others = signed.select(F.col("word").alias("near"), "signature")
    pairs = signed.join(others, "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "near").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(docs: DataFrame, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word with at least five letters and ``min_count`` occurrences.

    Words are runs of letters from A-Z, a-z and U+00C0 to U+00FF, with A-Z as
    a-z.  form is the near word that occurs most (the first in code-point
    order if several do), if that is at least ``min_ratio`` (over 1) times as
    often, else null.  root is what following forms from the word leads to,
    the word itself if it has none.  Null texts have no words.
    """
    words = stored(count_words(docs, 2 * ENDS + 1).where(F.col("n") >= min_count), "words")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    common = -F.col("best.col1") >= min_ratio * F.col("n")
    rows = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.col1")).alias("form_n"),
    )
    rows = stored(rows, "word-forms")
    # Counts grow along the forms, so they have no cycle.  Each pass follows them twice as far.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
