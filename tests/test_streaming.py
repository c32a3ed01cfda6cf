"""Streams fed in several batches, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from cellfeed.operators.cells import visible_cells
from cellfeed.queries import store
from cellfeed.sources.tables import read_cells
from cellfeed.streaming import jobs
from tests.helpers import rows


def _drop(folder: str, name: str, pdf: pd.DataFrame, part: int) -> None:
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    pdf.to_parquet(f"{folder}/{name}.parquet/part-{part:03d}.parquet", index=False)


@pytest.fixture(scope="module")
def lines_pdf(sf):
    return pd.read_parquet(f"{sf}/feed_lines.parquet")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_writes_streams_with_redelivery(spark, sf):
    inbox, out = _scratch(), _scratch()
    writes = pd.read_parquet(f"{sf}/cell_writes.parquet").sample(frac=1.0, random_state=3)
    parts = [writes.iloc[i::3] for i in range(3)] + [writes.head(40)]
    deltas, layer = f"{out}/deltas", f"{out}/layer"
    for i, part in enumerate(parts):
        _drop(inbox, "writes", part, i)
        stream = jobs.table_stream(spark, inbox, "writes")
        cells = jobs.cell_stream(jobs.table_stream(spark, sf, "cell_store"), stream)
        jobs.author_deltas_stream(cells, deltas, f"{out}/ck-deltas")
        stream = jobs.table_stream(spark, inbox, "writes")
        jobs.upsert_stream(stream, layer, f"{out}/ck-upsert")
    got = {r.author: r["count"] for r in jobs.author_counts(spark, deltas).collect()}
    exp = {r.author: r["count"] for r in store.count_by_author_after_writes(spark, sf).collect()}
    assert got == exp
    merged = visible_cells(read_cells(spark, f"{sf}/cell_store.parquet", layer))
    assert rows(merged) == rows(store.upsert_cells(spark, sf))


def test_folder_stream_imports_each_file_once(spark):
    inbox, out = _scratch(), _scratch()
    raw, ck = f"{out}/raw", f"{out}/ck"
    os.makedirs(f"{inbox}/dt=1")
    # Made-up feed lines; one hidden file must never be read.
    with open(f"{inbox}/dt=1/a.jsonl", "wb") as f:
        f.write(b'{"author":"ann"}\n{"author":"bob"}\n')
    with open(f"{inbox}/dt=1/_SUCCESS", "wb") as f:
        f.write(b"hidden\n")
    jobs.import_files_stream(jobs.folder_stream(spark, inbox), inbox, raw, ck)
    with open(f"{inbox}/dt=1/b.jsonl", "wb") as f:
        f.write(b'{"author":"bob"}\r\n{"author":"cy"}')
    jobs.import_files_stream(jobs.folder_stream(spark, inbox), inbox, raw, ck)
    stored = spark.read.parquet(raw)
    assert sorted(r.value for r in visible_cells(stored).collect()) == [
        '{"author":"ann"}',
        '{"author":"bob"}',
        '{"author":"cy"}',
    ]
    # Each file was imported exactly once: four lines stored in total.
    assert stored.count() == 4


@pytest.mark.parametrize("values", [(1, 2), (2, 1)])
def test_writes_of_one_version_in_two_batches(spark, values):
    """The greater payload wins for every field that it holds, whichever batch brings it."""
    inbox, out = _scratch(), _scratch()
    payloads = {1: '{"a":9,"link":"x","z":1}', 2: '{"b":2,"a":10,"link":"y"}'}
    for part, k in enumerate(values):
        _drop(inbox, "writes", pd.DataFrame([(k, "r1", "data", "json", payloads[k], 5)], columns=["write_id", "row_key", "family", "qualifier", "value", "version"]), part)
        stream = jobs.table_stream(spark, inbox, "writes")
        jobs.flatten_writes_stream(stream, f"{out}/flat", f"{out}/held", f"{out}/rejects", f"{out}/ck")
        stream = jobs.table_stream(spark, inbox, "writes")
        jobs.route_writes_stream(stream, f"{out}/info", f"{out}/link", f"{out}/routed", f"{out}/route-rejects", f"{out}/ck-route")
    cells = lambda table, held: {r.qualifier: r.value for r in jobs.settled_cells(spark, f"{out}/{table}", f"{out}/{held}").collect()}
    assert cells("flat", "held") == {"a": "10", "b": "2", "link": "y", "z": "1"}
    assert cells("info", "routed") == {"a": "10", "b": "2", "z": "1"}
    assert cells("link", "routed") == {"link": "y"}


def test_counts_look_up_keyed_state(spark, lines_pdf):
    """The plan of a batch keeps its state in the keyed store and reads no table of earlier lines."""
    inbox, out = _scratch(), _scratch()
    for part in range(2):
        _drop(inbox, "lines", lines_pdf.head(200), part)
        query = jobs.count_authors_stream(jobs.table_stream(spark, inbox, "lines"), f"{out}/counts", f"{out}/ck")
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsUpdated"] == 0 and state["numRowsTotal"] == lines_pdf.head(200)["line"].nunique()
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
