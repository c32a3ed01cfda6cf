"""The ready-to-run queries over whole folders of tables, values included, against the plain-Python model."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest

from cellfeed.queries.store import SCAN_COLUMN_SQL
from cellfeed.queries import ingest, records, store, streams
from tests import model
from tests.helpers import duck, rows


class Tables:
    """Rows of the input tables, read without Spark."""

    def __init__(self, folder: str):
        self.folder = folder
        scanned = duck(folder).execute(SCAN_COLUMN_SQL).df()
        self.stored = dict(zip(scanned.row_key, scanned.value))
        self.lines = {model.md5(x): x for x in self.read("feed_lines").line}
        found = (model.file_lines(f.file_path, f.content) or [] for f in self.read("feed_files").itertuples())
        self.file_lines = {model.md5(text): text for lines in found for _, text, _ in lines}
        writes = self.read("cell_writes").drop_duplicates("write_id")
        writes = writes[(writes.family == "data") & (writes.qualifier == "json")]
        self.writes = sorted(writes.itertuples(), key=lambda w: (w.version, w.value.encode()))

    def read(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.folder}/{name}.parquet")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return Tables(f"{data_root}/{request.param}")


def comparable(value):
    """Arrays and objects as parsed values, since their text may space or escape things in its own way."""
    return repr(model._plain(value)) if isinstance(value, (list, tuple)) else model.render(value)


def fields(payloads, job: int = 0, accept=(None,), keep=lambda key: True) -> dict:
    """(row_key, field) to value of the records that a job accepts; later records replace earlier ones."""
    return {
        (row_key, key): value
        for row_key, payload in payloads
        if model.reasons(payload)[job] in accept
        for key, value in model.last_wins(model.parse_object(payload))
        if keep(key)
    }


def check_cells(found, expected: dict) -> None:
    got = {(r.row_key, r.qualifier): r.value for r in found}
    assert len(got) == len(found) and set(got) == set(expected)
    for cell, value in expected.items():
        text = got[cell]
        if isinstance(value, (list, tuple)):
            text = repr(json.loads(text))
        assert text == comparable(value), cell


def info_and_link(payloads) -> tuple[dict, dict]:
    payloads = list(payloads)
    return fields(payloads, 1, (None, "no_link"), lambda k: k != "link"), fields(payloads, 1, keep=lambda k: k == "link")


def authors(payloads) -> dict:
    return dict(Counter(dict(model.last_wins(model.parse_object(p)))["author"] for p in payloads if model.reasons(p)[2] is None))


def counts(df) -> dict:
    return {r.author: r["count"] for r in df.collect()}


def test_flattened_tables(spark, tables):
    check_cells(records.flatten_json(spark, tables.folder).collect(), fields(tables.stored.items()))
    check_cells(ingest.flatten_feed_lines(spark, tables.folder).collect(), fields(tables.lines.items()))
    escaped = [(k, model.legacy_text(v)) for k, v in tables.stored.items()]
    check_cells(records.legacy_flatten_json(spark, tables.folder).collect(), fields(escaped))
    writes = [(w.row_key, w.value) for w in tables.writes]
    check_cells(streams.stream_flatten_writes(spark, tables.folder).collect(), fields(writes))


def test_routed_tables(spark, tables):
    info, link = info_and_link(tables.stored.items())
    check_cells(records.route_json_info(spark, tables.folder).collect(), info)
    check_cells(records.route_json_link(spark, tables.folder).collect(), link)
    for query, payloads in (
        (ingest.route_feed_lines, tables.lines.items()),
        (streams.stream_route_writes, [(w.row_key, w.value) for w in tables.writes]),
    ):
        found = query(spark, tables.folder).collect()
        for target, expected in zip(("info", "link"), info_and_link(payloads)):
            check_cells([r for r in found if r.target == target], expected)
    links = {r.link: r.records for r in records.count_by_link(spark, tables.folder).collect()}
    assert sum(links.values()) == len(link)
    texts = Counter(v for v in link.values() if isinstance(v, str))
    assert all(links[text] >= n for text, n in texts.items())


def test_rejects_carry_their_payloads(spark, tables):
    queries = records.flatten_json_rejects, records.route_json_rejects, records.count_by_author_rejects
    for job, query in enumerate(queries):
        expected = [(k, model.reasons(v)[job], v) for k, v in tables.stored.items() if model.reasons(v)[job]]
        assert rows(query(spark, tables.folder), ["row_key", "reason", "payload"]) == sorted(expected, key=repr)
    expected = [(w.write_id, model.reasons(w.value)[0], w.value) for w in tables.writes if model.reasons(w.value)[0]]
    found = streams.flatten_writes_rejects(spark, tables.folder)
    assert rows(found, ["write_id", "reason", "payload"]) == sorted(expected, key=repr)


def test_imported_tables(spark, tables):
    for query, lines in (
        (ingest.import_feed_files, tables.file_lines),
        (streams.stream_import_files, tables.file_lines),
        (streams.stream_import_lines, tables.lines),
    ):
        assert rows(query(spark, tables.folder)) == sorted(((k, "data", "json", v) for k, v in lines.items()), key=repr)
    assert rows(streams.stream_upsert_cells(spark, tables.folder)) == rows(store.upsert_cells(spark, tables.folder))


def test_author_counts(spark, tables):
    lines = authors(tables.lines.values())
    assert counts(ingest.count_authors_from_lines(spark, tables.folder)) == lines
    assert counts(streams.stream_count_by_author(spark, tables.folder)) == lines
    assert counts(ingest.count_authors_from_files(spark, tables.folder)) == authors(tables.file_lines.values())
    written = sorted(authors(tables.stored.values()).items(), key=lambda a: a[0].encode())
    found = sorted(map(tuple, records.write_author_counts(spark, tables.folder).collect()))
    assert found == [(k, f"{author}\t{n}") for k, (author, n) in enumerate(written, 1)]


def test_author_counts_after_writes(spark, tables):
    cells = tables.read("cell_store")
    cells = cells[(cells.family == "data") & (cells.qualifier == "json")]
    newest: dict = {}
    for c in [*cells.itertuples(), *tables.writes]:
        newest[c.row_key] = max(newest.get(c.row_key, (-1, b"")), (c.version, c.value.encode()))
    expected = authors(value.decode() for _, value in newest.values())
    assert counts(store.count_by_author_after_writes(spark, tables.folder)) == expected
    assert counts(streams.stream_count_by_author_writes(spark, tables.folder)) == expected
