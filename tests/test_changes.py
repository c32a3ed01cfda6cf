"""What replaced feed records change: fields, authors and cells left behind.  All records are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cellfeed.operators.cells import visible_cells
from cellfeed.plans.changes import author_changes, field_changes, log_author_changes, purge_stale_cells
from cellfeed.queries import records, store as store_queries
from cellfeed.schemas import CELL_SCHEMA
from cellfeed.sources.tables import read_output


def _cells(spark, *rows):
    return spark.createDataFrame([(key, "data", "json", value, version) for key, value, version in rows], CELL_SCHEMA)


def _timed(spark, *rows):
    at = dt.datetime.fromisoformat
    data = [(key, "data", "json", value, version, at(f"{when}+00:00")) for key, value, version, when in rows]
    return spark.createDataFrame(data, "row_key string, family string, qualifier string, value string, "
                                       "version bigint, written_at timestamp")


def test_field_changes(spark):
    store = _cells(
        spark,
        ("a", '{"n":7,"s":"x","o":{"p":1,"q":[1.50,"\\u0041"]},"gone":true,"z":null}', 5),
        ("b", "not json", 5),
        ("c", '{"late":1}', 9),
        ("d", '{"big":{"n":12345678901234567890123456789012345678901}}', 5),
    )
    writes = _cells(
        spark,
        ("a", '{"s":"x","n":"7","o":{"q":[1.5,"A"],"p":0,"p":1},"z":"","new":[1]}', 6),
        ("b", '{"k":null}', 6),
        ("c", '{"late":2}', 8),
        ("d", '{"big":{"n":12345678901234567890123456789012345678902}}', 6),
        ("unknown", '{"k":1}', 6),
    )
    got = sorted(map(tuple, field_changes(store, writes).collect()))
    big = '{"n":1234567890123456789012345678901234567890%d}'
    assert got == [
        ("a", "gone", "removed", "true", None),
        ("a", "n", "changed", "7", "7"),
        ("a", "new", "added", None, "[1]"),
        ("a", "z", "changed", None, ""),
        ("b", "k", "added", None, None),
        ("d", "big", "changed", big % 1, big % 2),
    ]
    assert field_changes(store.unionByName(writes), writes).isEmpty()


def test_author_changes_by_day(spark):
    store = _cells(spark, ("a", '{"author":"ann"}', 5), ("b", '{"author":"ann"}', 5))
    writes = _timed(
        spark,
        ("a", '{"author":"bob"}', 6, "2026-03-01T23:59:59"),
        ("a", '{"author":"bob"}', 6, "2026-03-01T23:59:59"),
        ("b", '{"author":"cy"}', 4, "2026-03-01T00:00:00"),
        ("a", '{"author":"ann"}', 7, "2026-03-02T00:00:00"),
        ("b", '{"author":1}', 7, "2026-03-02T10:00:00"),
        ("new", '{"author":""}', 1, "2026-03-02T10:00:00"),
    )
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    expected = [(first, "ann", 1, 0), (first, "bob", 0, 1), (second, "", 0, 1), (second, "ann", 1, 1), (second, "bob", 1, 0)]
    assert sorted(map(tuple, author_changes(store, writes).collect())) == expected
    log = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/log"
    for _ in range(2):  # a repeated run adds nothing
        log_author_changes(store, writes, log)
    assert spark.read.parquet(log).count() == len(expected)


def test_author_changes_lead_to_the_counts_after_the_writes(spark, sf):
    counts = {r.author: r["count"] for r in records.count_by_author(spark, sf).collect()}
    for r in store_queries.author_count_changes(spark, sf).collect():
        counts[r.author] = counts.get(r.author, 0) + r.added - r.retracted
    after = {r.author: r["count"] for r in store_queries.count_by_author_after_writes(spark, sf).collect()}
    assert {author: n for author, n in counts.items() if n} == after


def test_purge_stale_cells(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = _cells(spark, ("a", '{"x":1,"y":2}', 1), ("a", '{"x":3}', 2), ("b", '{"x":1}', 1), ("b", "refused", 2))
    flat = spark.createDataFrame(
        [("a", "data", "x", "3", 2), ("a", "data", "y", "2", 1), ("b", "data", "x", "1", 1), ("b", "data", "x", "1", 1)],
        CELL_SCHEMA,
    )
    kept, removed = purge_stale_cells(store, flat, f"{out}/first")
    assert sorted((r.row_key, r.qualifier, r.version) for r in read_output(spark, removed).collect()) == [
        ("a", "y", 1), ("b", "x", 1),
    ]
    assert [tuple(r) for r in visible_cells(read_output(spark, kept)).collect()] == [("a", "data", "x", "3", 2)]
    _, again = purge_stale_cells(store, read_output(spark, kept), f"{out}/second")
    assert not os.path.exists(again)
