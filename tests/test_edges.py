"""Inputs at the edge of what the jobs accept; all values are made up for the test."""

from __future__ import annotations

import tempfile

import pytest

from cellfeed.operators.cells import visible_cells
from cellfeed.operators.ranges import key_range_counts
from cellfeed.plans.records import judge, run_count
from cellfeed.sources.tables import read_cells
from cellfeed.streaming import jobs

CELLS = "row_key string, family string, qualifier string, value string, version long"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_missing_source_table_fails(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_cells(spark, scratch() + "/absent")


def test_integers_of_any_length(spark):
    digits = "7" * 5000
    rows = judge(spark.createDataFrame([("k", f'{{"author":"a","n":{digits}}}')], "row_key string, payload string"))
    assert {e.key: e.value for e in rows.first().entries} == {"author": "a", "n": digits}


def test_one_numbered_line_for_an_author_with_a_line_break(spark):
    rows = [("1", "data", "json", '{"author":"a\\nb"}', 1), ("2", "data", "json", '{"author":"c"}', 1)]
    out = scratch()
    result = run_count(spark.createDataFrame(rows, CELLS), f"{out}/counts", f"{out}/rejects")
    assert sorted(map(tuple, result.outputs["lines"].collect())) == [(1, "a\nb\t1"), (2, "c\t1")]


def test_key_ranges_by_hand(spark):
    keys = ["00000000aa", "00000000bb", "0000000a", "7fffffff", "ffffffff"]
    cells = spark.createDataFrame([(k, "d", "q", "v", 1) for k in keys], CELLS)
    plans = [(1, 0, 2**62, 2), (2, 0, 2**32 - 1, 1), (3, 1, 10, 2), (4, 9, 3, 1), (5, -5, 2, 0)]
    counts = key_range_counts(cells, spark.createDataFrame(plans, "plan_id long, lo long, hi long, n_splits int"))
    step = 2**62 // 3
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [
            (1, 0, 0, step - 1, 5), (1, 1, step, 2 * step - 1, 0), (1, 2, 2 * step, 2**62, 0),
            (2, 0, 0, 2**31 - 2, 3), (2, 1, 2**31 - 1, 2**32 - 1, 2),
            (3, 0, 1, 3, 0), (3, 1, 4, 6, 0), (3, 2, 7, 10, 1), (3, None, None, None, 4),
            (5, 0, -5, 2, 2), (5, None, None, None, 3),
        ],
        key=str,
    )


def test_equal_versions_keep_one_write_whole(spark):
    inbox, out = scratch(), scratch()
    writes = [
        (1, "k", "data", "json", '{"a":"9","b":"1"}', 5), (2, "k", "data", "json", '{"a":"1","b":"2","c":"3"}', 5),
        (3, "k", "data", "json", "no object", 6), (3, "k", "data", "json", "no object", 6),
    ]
    spark.createDataFrame(writes, "write_id long, " + CELLS).repartition(3).write.parquet(f"{inbox}/writes.parquet")
    for _ in range(2):  # the second run finds nothing new
        jobs.flatten_writes_stream(jobs.table_stream(spark, inbox, "writes"), f"{out}/flat", f"{out}/held", f"{out}/rejects", f"{out}/ck")
    cells = jobs.settled_cells(spark, f"{out}/flat", f"{out}/held").collect()
    assert {r.qualifier: r.value for r in cells} == {"a": "9", "b": "1", "c": "3"}
    refused = jobs.refused(spark, f"{out}/rejects").collect()
    assert [(r.write_id, r.version, r.reason, r.payload) for r in refused] == [(3, 6, "not_object", "no object")]
