"""Key ranges, split points and sketches against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest

from cellfeed.operators.ranges import halving_ranges
from cellfeed.queries import ingest, records, store


def _keys(folder):
    keys = pd.read_parquet(f"{folder}/cell_store.parquet").row_key.drop_duplicates()
    return sorted(int(k[:8], 16) for k in keys)


def _halving(keys, parts=10):
    limit = math.ceil(len(keys) / parts)
    out, todo = [], [(0, (1 << 32) - 1)]
    while todo:
        a, b = todo.pop()
        n = sum(1 for k in keys if a <= k <= b)
        if n > limit and a < b:
            m = (a + b) // 2
            todo += [(a, m), (m + 1, b)]
        else:
            out.append((a, b, n))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_key_space(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in store.split_key_space(spark, where).collect())
    assert got == _halving(_keys(where))


def test_halving_with_a_hot_key(spark):
    # Made-up keys: one prefix holds most rows, so halving reaches one-value ranges.
    keys = [f"{0x12345678:08x}{i:024x}" for i in range(50)] + [f"{i * 2**26:08x}" + "0" * 24 for i in range(20)]
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    got = sorted(tuple(r) for r in halving_ranges(df).collect())
    assert got == _halving(sorted(int(k[:8], 16) for k in set(keys)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_splits(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    keys = _keys(where)
    n = len(keys)
    got = sorted(tuple(r) for r in store.approx_key_range_splits(spark, where).collect())
    assert [s for s, _ in got] == list(range(1, 10))
    prev = -1
    for split_no, key in got:
        below = sum(1 for k in keys if k < key)
        assert abs(below - split_no / 10 * n) <= 0.01 * n + 1
        assert key >= prev
        prev = key


def test_approx_authors(spark, data_root):
    where = f"{data_root}/sf0.1"
    authors = [r.author for r in records.extract_author(spark, where).collect()]
    exact = Counter(authors)
    n = len(authors)
    est = records.approx_distinct_authors(spark, where).first().authors
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    top = {r.author: r["count"] for r in records.approx_top_authors(spark, where).collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in top and abs(top[a] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert a not in top
    lines = pd.read_parquet(f"{where}/feed_lines.parquet").line
    r = ingest.approx_distinct_lines(spark, where).first()
    assert r.lines == len(lines) and abs(r.distinct - lines.nunique()) <= 0.02 * lines.nunique()
