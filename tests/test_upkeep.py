"""Refreshed, withdrawn and repaired tables equal freshly made ones; equal records are found however they are written."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cellfeed.functions.keys import escape_bytes
from cellfeed.operators.cells import live_cells
from cellfeed.operators.equal_records import equal_records
from cellfeed.plans.records import flatten_cells, judge, run_flatten, run_route
from cellfeed.plans.repair import migrate_escaped_table, repaired_cells
from cellfeed.plans.upkeep import refresh_tables
from cellfeed.schemas import CELL_SCHEMA
from cellfeed.sources.tables import append_cells, read_cells, read_output
from cellfeed.workspace import new_folder


def derived(spark, cells):
    flat, info, link = (new_folder(spark, n) for n in ("flat", "info", "link"))
    run_flatten(cells, flat, new_folder(spark, "rejects"))
    run_route(cells, info, link, new_folder(spark, "rejects"))
    return {"flat": flat, "info": info, "link": link}


def held(spark, tables):
    """Every live cell; arrays and objects as values, since their text may differ."""
    read = lambda v: json.dumps(json.loads(v), sort_keys=True) if v[:1] in ("{", "[") else v
    return {
        name: {(r.row_key, r.family, r.qualifier): read(r.value) for r in live_cells(read_output(spark, path)).collect()}
        for name, path in tables.items()
    }


def record(key, payload, version):
    return (key, "data", "json", payload, version)


def test_refreshed_tables_equal_new_ones(spark):
    store, layer = new_folder(spark, "store"), new_folder(spark, "layer")
    before = [
        record("same", '{"link":"l","a":1}', 5),
        record("nested", '{"link":"l","a":{"x":1,"y":[2]},"s":"{\\"x\\":1,\\"y\\":2}"}', 5),
        record("refused", '{"link":"l","a":1}', 5),
        record("unlinked", '{"link":"l","a":1}', 5),
        record("late", '{"link":"new"}', 9),
        record("apart", '{"link":"l","b":2}', 5),
    ]
    after = [
        record("same", '{"a":1,"link":"l"}', 6),
        record("nested", '{"link":"l","a":{"y":[2],"x":1},"s":"{\\"y\\":2,\\"x\\":1}"}', 6),
        record("refused", '{"link":null,"a":1}', 6),
        record("unlinked", '{"a":"1","":true}', 6),
        record("late", '{"link":"old","c":3}', 8),
        record("fresh", '{"link":"f","a":[]}', 1),
        ("apart", "meta", "src", "x", 6),
    ]
    append_cells(spark.createDataFrame(before, CELL_SCHEMA), store)
    tables, writes = derived(spark, read_cells(spark, store)), spark.createDataFrame(after + after[:1], CELL_SCHEMA)
    changes = refresh_tables(spark, [store, layer], writes, tables)
    assert {tuple(r) for r in changes.select("target", "row_key", "qualifier", "action", "value").collect()} == {
        ("flat", "nested", "s", "put", '{"y":2,"x":1}'), ("info", "nested", "s", "put", '{"y":2,"x":1}'),
        ("flat", "refused", "link", "delete", None), ("flat", "refused", "a", "delete", None),
        ("info", "refused", "a", "delete", None), ("link", "refused", "link", "delete", None),
        ("flat", "unlinked", "link", "delete", None), ("link", "unlinked", "link", "delete", None),
        ("flat", "unlinked", "", "put", "true"), ("info", "unlinked", "", "put", "true"),
        ("flat", "fresh", "link", "put", "f"), ("link", "fresh", "link", "put", "f"),
        ("flat", "fresh", "a", "put", "[]"), ("info", "fresh", "a", "put", "[]"),
    }
    assert held(spark, tables) == held(spark, derived(spark, read_cells(spark, store, layer)))
    assert refresh_tables(spark, [store, layer], writes, tables).isEmpty()
    # A deleted cell can come back.
    again = spark.createDataFrame([record("refused", '{"link":"l","a":1}', 7)], CELL_SCHEMA)
    assert refresh_tables(spark, [store, layer], again, tables).count() == 4
    assert held(spark, tables) == held(spark, derived(spark, read_cells(spark, store, layer)))


@pytest.mark.parametrize("text, wanted", [
    ("plain / text", "plain / text"),
    (r"\xC3\xA9\xF0\x9F\x8E\x89", "é🎉"),
    (r"a\x5Cnb\x5C/\x5C\x5Cx41", "a\nb/\\x41"),
    (r"\x5Cud83c\x5Cudf89\x5Cu00E9", "🎉é"),
    (r"\x5Cq \x5Cu12 \x5C", "\\q \\u12 \\"),
    (r"\x09\x00", "\t\0"),
    (r'{"k\\xC3\\xA9":["\\x5Cn","a\\x5Cq",1.50,null],"b\\x5C":{}}', '{"ké":["\\n","a\\\\q",1.50,null],"b\\\\":{}}'),
])
def test_repaired_text(spark, text, wanted):
    cells = spark.createDataFrame([("k", "data", "q", text)], "row_key string, family string, qualifier string, value string")
    assert repaired_cells(cells).first().value == wanted


def test_long_texts_are_repaired(spark):
    text = 'é\\"\n' * 100_000 + "x" * 100_000
    source = spark.createDataFrame([("k", text.replace('"', "/"))], "row_key string, value string")
    escaped = source.select("row_key", F.lit("data").alias("family"), F.lit("q").alias("qualifier"), escape_bytes("value").alias("value"))
    assert repaired_cells(escaped).first().value == text.replace('\\"', "/")


def test_a_repaired_table_equals_a_flattened_one(spark, sf):
    from cellfeed.queries import records

    keys = lambda df: {(r.row_key, r.qualifier): r.value for r in df.collect()}
    got = keys(migrate_escaped_table(records.legacy_flatten_json(spark, sf), new_folder(spark, "repaired")))
    flat = keys(records.flatten_json(spark, sf))
    both = {k for k, _ in got} & {k for k, _ in flat}
    read = lambda v: json.loads(v) if v[:1] in ("{", "[") and v not in got.values() else v
    differ = [(k, v, got.get(k)) for k, v in flat.items() if k[0] in both and read(v) != read(got.get(k, ""))]
    assert len(both) > 100 and not differ


def test_equal_records(spark):
    rows = [
        ("b", '{"a":1,"b":{"x":[1,2],"y":"\\u00e9"}}'), ("a", ' {"b":{"y":"é","x":[1, 2]},"a":0,"a":1}'), ("c", '{"a":"1","b":{"x":[1,2],"y":"é"}}'),
        ("d", '{"a":1,"b":{"x":[2,1],"y":"é"}}'), ("e", '{"a":1,"b":{"x":[1,2],"y":"e\u0301"}}'), ("f", '{"a":[1,"1"]}'), ("g", '{"a":["1",1]}'),
        ("h", "{}"), ("i", "{ }"), ("j", '{"a":null}'), ("k", '{"a":"null"}'), ("l", "[]"), ("m", "no json"), ("a", '{"a":"[]"}'), ("n", '{"a":[]}'),
    ]
    got = equal_records(spark.createDataFrame(rows, "row_key string, payload string")).collect()
    alone = [("a", "a", 1), *((k, k, 1) for k in "cdefgjkn")]
    assert sorted(map(tuple, got)) == sorted([("a", "a", 2), ("b", "a", 2), ("h", "h", 2), ("i", "h", 2), *alone])
