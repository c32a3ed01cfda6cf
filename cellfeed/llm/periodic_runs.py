"""Stretches of a text whose words repeat with a short period, and texts with one copy of each.

Two places of a text are a maximal pair if the same words follow both, but
neither the words before them nor the next words after agree.  A pair whose
shared words are long against its distance is a run: a stretch with that
period that cannot be extended.  The pairs come from the tree of intervals of
the suffix array, walked from the deepest up.  Each interval holds the places
where its shared words start, and joining two intervals gives its pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from cellfeed.llm.batches import strings


def suffix_ranks(words: np.ndarray, least: int) -> np.ndarray | None:
    """The rank of the suffix at each place, or None if no two suffixes share ``least`` words."""
    n, size, ranks = len(words), 1, words
    while ranks.max() + 1 < n:
        after = np.zeros(n, np.int64)
        after[: max(n - size, 0)] = ranks[size:] + 1
        ranks = np.unique(ranks * (n + 1) + after, return_inverse=True)[1]
        size *= 2
    return ranks if size > least else None


def shared_words(words: list[int], ranks: list[int], order: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in ``order``; 0 for the first."""
    n, shared, h = len(words), [0] * len(words), 0
    for place, rank in enumerate(ranks):
        if rank:
            other = order[rank - 1]
            stop = n - max(place, other)
            while h < stop and words[place + h] == words[other + h]:
                h += 1
            shared[rank] = h
            h = max(h - 1, 0)
        else:
            h = 0
    return shared


def find_runs(words: list, min_length: int = 24, min_exponent: int = 3) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run, by start and period.

    A run has at least ``min_length`` words and ``min_exponent`` periods.
    """
    least = min_length - min_length // min_exponent  # words that the places of a run's pair share
    if len(words) < min_length:
        return []
    numbers: dict = {}
    left = [numbers.setdefault(w, len(numbers)) for w in words]
    ranks = suffix_ranks(np.array(left), least)
    if ranks is None:
        return []
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    order = order.tolist()
    shared = shared_words(left, ranks.tolist(), order)
    left.append(-1)  # the word left of place 0 is left[-1]
    periods: dict[tuple[int, int], int] = {}

    def pair(x: int, y: int, depth: int) -> None:
        period = y - x
        if left[x - 1] != left[y - 1] and period * (min_exponent - 1) <= depth and period + depth >= min_length:
            span = x, y + depth
            periods[span] = min(period, periods.get(span, period))

    def joined(a: list[int], b: list[int], depth: int) -> list[int]:
        """The places of both intervals, in order.

        Only the nearest places can be a run's smallest period apart: one in
        between would make that period shorter.
        """
        few, many = (a, b) if len(a) < len(b) else (b, a)
        for x in few:
            k = bisect_left(many, x)
            if k:
                pair(many[k - 1], x, depth)
            if k < len(many):
                pair(x, many[k], depth)
        for x in few:
            insort(many, x)
        return many

    open_: list[tuple[int, list[int]]] = []  # intervals around the current suffix, the deepest last
    places = [order[0]]
    for place, depth in zip([*order[1:], -1], [*shared[1:], 0]):
        while open_ and open_[-1][0] >= depth:
            inner, earlier = open_.pop()
            places = joined(earlier, places, inner)
        if depth >= least:
            open_.append((depth, places))
        places = [place]
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words but for those that any run holds after its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return [w for w, k in zip(words, kept) if k]


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def periodic_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """doc_id, runs and collapsed for each row of ``docs`` (doc_id, text).

    runs holds the start (a word's number from 0), length and smallest period
    of every run, by start and period.  collapsed is the text's words with a
    space between them, without those that repeat a run's first period.  Words
    are separated by ASCII white space.  A null text has no words; rows that
    repeat each give a row, and other columns are ignored.
    """
    row = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf(FOUND)
    def found(text: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for t in strings(text):
            words = t.encode("utf-8", "replace").split()
            own = find_runs(words, min_length, min_exponent)
            runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
            collapsed.append(b" ".join(without_repeats(words, own) if own else words).decode())
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(row)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return docs.select("doc_id", found("text").alias("f")).select("doc_id", "f.*")
