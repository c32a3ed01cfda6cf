"""Cell-table and line reports compared with the DuckDB statements beside them."""

from __future__ import annotations

import pytest

from cellfeed.queries import ingest, store
from tests.helpers import duck, rows

QUERIES = {
    store.scan_column: store.SCAN_COLUMN_SQL,
    store.upsert_cells: store.MERGED_CELLS_SQL,
    store.compact_cell_store: store.VISIBLE_CELLS_SQL,
    store.cell_version_history: store.VERSION_HISTORY_SQL,
    store.late_writes: store.LATE_WRITES_SQL,
    store.column_census: store.COLUMN_CENSUS_SQL,
    store.key_ranges: store.KEY_RANGES_SQL,
    store.write_cells_by_key_range: store.CELLS_BY_KEY_RANGE_SQL,
    store.split_key_space: store.SPLIT_KEY_SPACE_SQL,
    store.cells_as_of: store.CELLS_AS_OF_SQL,
    store.trim_cell_versions: store.TRIMMED_VERSIONS_SQL,
    store.revert_writes: store.REVERTED_CELLS_SQL,
    ingest.line_keys: ingest.LINE_KEYS_SQL,
    ingest.duplicate_lines: ingest.DUPLICATE_LINES_SQL,
    ingest.import_lines: ingest.IMPORTED_LINES_SQL,
    ingest.import_counters: ingest.IMPORT_COUNTERS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_matches_sql(spark, data_root, folder, query):
    where = f"{data_root}/{folder}"
    expected = duck(where).execute(QUERIES[query]).df()
    got = query(spark, where)
    assert rows(got, list(expected.columns)) == rows(expected)
