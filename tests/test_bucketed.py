"""Cell tables in buckets of row keys."""

from __future__ import annotations

from cellfeed.operators.cells import scan_column, visible_cells
from cellfeed.queries import store
from cellfeed.queries.inputs import cell_store, table
from cellfeed.sources.tables import append_bucketed, read_bucketed
from cellfeed.workspace import new_folder
from tests.helpers import rows


def test_scans_of_buckets_need_no_shuffle(spark, sf):
    path = new_folder(spark, "o'clock")
    append_bucketed(cell_store(spark, sf), path, 16)
    append_bucketed(table(spark, sf, "cell_writes"), path, 16)
    scan = scan_column(read_bucketed(spark, path, 16), "data", "json")
    merged = store.upsert_cells(spark, sf)
    assert rows(scan) == rows(merged.where("family = 'data' and qualifier = 'json'").select("row_key", "value", "version"))
    for df in (scan, visible_cells(read_bucketed(spark, path, 16))):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_compacted_scan_equals_scan(spark, sf):
    assert rows(store.scan_compacted_column(spark, sf)) == rows(store.scan_column(spark, sf))
