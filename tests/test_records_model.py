"""The record jobs checked row by row against the plain-Python model."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from cellfeed.queries.store import SCAN_COLUMN_SQL
from cellfeed.plans.records import flatten_cells
from cellfeed.queries import records
from cellfeed.queries.inputs import judged
from tests import model
from tests.helpers import duck, rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    scanned = duck(folder).execute(SCAN_COLUMN_SQL).df()
    return folder, list(zip(scanned.row_key, scanned.value))


def test_record_status(spark, case):
    folder, scanned = case
    expected = sorted(((k, *model.reasons(v)) for k, v in scanned), key=repr)
    assert rows(records.record_status(spark, folder)) == expected


def test_parse_objects(spark, case):
    folder, scanned = case
    got = {r.row_key: r.fields for r in records.parse_objects(spark, folder).collect()}
    assert set(got) == {k for k, _ in scanned}
    for k, v in scanned:
        pairs = model.parse_object(v)
        if pairs is None:
            assert got[k] is None, v
            continue
        exp = {key: model.render(val) for key, val in model.last_wins(pairs)}
        assert set(got[k]) == set(exp), v
        for key, text in exp.items():
            val = dict(model.last_wins(pairs))[key]
            if isinstance(val, (list, tuple)):
                assert json.loads(got[k][key]) == json.loads(text)
            else:
                assert got[k][key] == text, (v, key)


def test_flatten_cells(spark, case):
    folder, scanned = case
    expected = {}
    for k, v in scanned:
        if model.reasons(v)[0] is None:
            for key, val in model.last_wins(model.parse_object(v)):
                expected[(k, key)] = val
    got = {(r[0], r[2]): r[3] for r in rows(flatten_cells(judged(spark, folder)))}
    assert set(got) == set(expected)
    for ident, val in expected.items():
        if isinstance(val, (list, tuple)):
            assert json.loads(got[ident]) == model._plain(val)
        else:
            assert got[ident] == model.render(val), ident


def test_count_by_author(spark, case):
    folder, scanned = case
    exp = Counter()
    for _, v in scanned:
        if model.reasons(v)[2] is None:
            exp[dict(model.last_wins(model.parse_object(v)))["author"]] += 1
    got = {r.author: r["count"] for r in records.count_by_author(spark, folder).collect()}
    assert got == dict(exp)


def test_legacy_count_by_author(spark, case):
    folder, scanned = case
    exp = Counter()
    for _, v in scanned:
        text = model.legacy_text(v)
        if model.reasons(text)[2] is None:
            exp[dict(model.last_wins(model.parse_object(text)))["author"]] += 1
    got = {r.author: r["count"] for r in records.legacy_count_by_author(spark, folder).collect()}
    assert got == dict(exp)


def test_route_link_and_info(spark, case):
    folder, scanned = case
    info, link = [], []
    for k, v in scanned:
        route = model.reasons(v)[1]
        if route in (None, "no_link"):
            for key, val in model.last_wins(model.parse_object(v)):
                if key != "link":
                    info.append((k, key))
        if route is None:
            link.append((k, "link"))
    assert sorted(r[:1] + r[2:3] for r in rows(records.route_json_info(spark, folder))) == sorted(info)
    assert sorted(r[:1] + r[2:3] for r in rows(records.route_json_link(spark, folder))) == sorted(link)


def test_field_census(spark, case):
    folder, scanned = case
    exp: dict = {}
    for _, v in scanned:
        pairs = model.parse_object(v)
        if pairs is None:
            continue
        for key, val in model.last_wins(pairs):
            c = exp.setdefault(key, Counter())
            c["records"] += 1
            c[model.json_type(val)] += 1
    got = {r.field: r for r in records.field_census(spark, folder).collect()}
    assert set(got) == set(exp)
    for key, c in exp.items():
        r = got[key]
        assert (r.records, r.strings, r.numbers, r.booleans, r.nulls, r.arrays, r.objects) == (
            c["records"], c["string"], c["number"], c["boolean"], c["null"], c["array"], c["object"]
        ), key


def test_escape_cells(spark, case):
    folder, scanned = case
    expected = sorted(((k, model.escape(v)) for k, v in scanned), key=repr)
    assert rows(records.escape_cells(spark, folder)) == expected


def test_counters_and_summary(spark, case):
    folder, scanned = case
    status = [model.reasons(v) for _, v in scanned]
    n = len(status)
    for i, fn in enumerate([records.flatten_counters, records.route_counters, records.count_counters]):
        r = fn(spark, folder).first()
        errors = sum(1 for s in status if s[i] is not None)
        assert (r.rows, r.cols, r.valid, r.error) == (n, n, n - errors, errors)
    summary = {(r.job, r.reason): r.records for r in records.reject_summary(spark, folder).collect()}
    exp = Counter()
    for s in status:
        for job, reason in zip(("flatten", "route", "count"), s):
            if reason:
                exp[(job, reason)] += 1
    assert summary == dict(exp)


def test_to_wide_and_rows(spark, case):
    folder, scanned = case
    accepted = {k: dict(model.last_wins(model.parse_object(v))) for k, v in scanned if model.reasons(v)[0] is None}
    wide = {r.row_key: r for r in records.to_wide(spark, folder).collect()}
    assert set(wide) == set(accepted)
    for k, d in accepted.items():
        for q in ("author", "link", "title", "updated"):
            exp = model.render(d[q]) if q in d else None
            if not isinstance(d.get(q), (list, tuple)):
                assert wide[k][q] == exp
    sparse = {r.row_key: r.columns for r in records.to_rows(spark, folder).collect()}
    assert {k: set(v) for k, v in sparse.items()} == {k: set(d) for k, d in accepted.items()}
