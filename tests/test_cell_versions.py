"""Past states, short histories and taken-back writes of cell tables, against rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellfeed.operators.cells import cells_as_of, column_census, kept_versions, late_writes, live_cells, version_history
from cellfeed.plans.upkeep import revert_writes
from cellfeed.schemas import CELL_SCHEMA
from cellfeed.sources.tables import append_cells, read_cells
from cellfeed.workspace import new_folder

# Row a has three versions, with a tie in the newest and a copy; b was deleted at version 4; c has one value.
STORED = [("a", "x", 1), ("a", "y", 3), ("a", "z", 5), ("a", "zz", 5), ("a", "zz", 5), ("b", "p", 2), ("b", None, 4), ("c", "", 9)]


def cells(spark, rows):
    return spark.createDataFrame([(key, "data", "q", value, version) for key, value, version in rows], CELL_SCHEMA)


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_the_past_holds_no_later_writes(spark):
    stored = cells(spark, STORED)
    for at, expected in {0: [], 2: [("a", "x"), ("b", "p")], 4: [("a", "y")], 9: [("a", "zz"), ("c", "")]}.items():
        assert found(cells_as_of(stored, at), "row_key", "value") == sorted(expected, key=repr)


def test_short_histories(spark):
    stored = cells(spark, STORED)
    newest = [("a", "zz", 5), ("b", None, 4), ("c", "", 9)]
    kept = lambda keep, since: found(kept_versions(stored, keep, since), "row_key", "value", "version")
    assert kept(1, 0) == kept(5, 99) == newest
    assert kept(2, 0) == sorted([*newest, ("a", "y", 3), ("b", "p", 2)], key=repr)
    assert kept(3, 3) == sorted([*newest, ("a", "y", 3)], key=repr)
    assert kept_versions(stored.where("version < 0"), 2, 0).count() == 0
    # A task passes on no more than the kept versions of a cell.
    plan = kept_versions(stored, 2, 0)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_reports_of_versions(spark):
    stored = cells(spark, [r for r in STORED if r[1] is not None])
    assert found(version_history(stored), "row_key", "stored", "versions", "oldest_version", "newest_version", "newest_tied") == [
        ("a", 5, 3, 1, 5, True), ("b", 1, 1, 2, 2, False), ("c", 1, 1, 9, 9, False)]
    assert found(column_census(stored), "family", "qualifier", "row_keys", "cells", "stored") == [("data", "q", 3, 6, 7)]
    writes = cells(spark, [("a", "late", 4), ("a", "a", 5), ("a", "zzz", 5), ("c", "new", 10), ("d", "other", 1)])
    late = late_writes(stored, writes.withColumn("write_id", F.length("value")))
    assert found(late, "row_key", "version", "stored_version", "lag_ms") == [("a", 4, 5, 1), ("a", 5, 5, 0)]


def test_reverted_writes_leave_what_the_others_merge(spark):
    stored, path = cells(spark, STORED), new_folder(spark, "writes")
    good = [("a", "kept", 6), ("c", "twice", 11), ("e", "fine", 1)]
    bad = [("a", "wrong", 7), ("b", "wrong", 5), ("c", "twice", 11), ("d", "wrong", 3), ("e", "older", 0)]
    writes = cells(spark, good).withColumn("bad", F.lit(None).cast("boolean")).unionByName(cells(spark, bad).withColumn("bad", F.lit(True)))
    append_cells(writes, path)
    changes = revert_writes(stored, writes, F.col("bad"), path)
    assert found(changes, "row_key", "action", "value", "version") == [
        ("a", "restore", "kept", 7), ("b", "delete", None, 5), ("d", "delete", None, 3)]
    merged = lambda more: found(live_cells(stored.unionByName(more)), "row_key", "value")
    assert merged(read_cells(spark, path)) == merged(cells(spark, good))
    # A later write wins over what was restored, and nothing is left to take back.
    assert merged(read_cells(spark, path).unionByName(cells(spark, [("a", "next", 9)])))[0] == ("a", "next")
    assert revert_writes(stored.unionByName(read_cells(spark, path)), writes, F.lit(False), path).count() == 0
