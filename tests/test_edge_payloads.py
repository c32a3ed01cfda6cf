"""Literal expectations for single payloads (hand-written records)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellfeed.plans.records import count_by_field, extract_field, flatten_cells, judge

CASES = [
    ('{"author":"ann","link":"http://a/1"}', None, None, None),
    ('{"author":"bob","title":"T"}', None, "no_link", None),
    ('{"link":"http://a/3"}', None, "no_info", "missing_field"),
    ('{"title":"T","link":"http://a/4"}', None, None, "missing_field"),
    ('{"author":7,"link":"x"}', None, None, "not_string"),
    ('{"author":null,"link":"x"}', "null_value", "null_value", "missing_field"),
    ('{"author":"bob","title":null,"link":"x"}', "null_value", "null_value", None),
    ('{"author":"","link":"x"}', None, None, None),
    ("{}", "empty_object", "empty_object", "missing_field"),
    ('[{"author":"x"}]', "not_object", "not_object", "not_object"),
    ("null", "not_object", "not_object", "not_object"),
    ("", "not_object", "not_object", "not_object"),
    ("   ", "not_object", "not_object", "not_object"),
    ('{"author":"ann"', "not_object", "not_object", "not_object"),
    ('{"author":"ann"} junk', "not_object", "not_object", "not_object"),
    ('{"a":1},{"":"x"}]', "not_object", "not_object", "not_object"),
    ("{'author':'ann'}", "not_object", "not_object", "not_object"),
    ('{"author":"x","author":"ann","link":"x"}', None, None, None),
    ('{"author":7,"t":{"x":1,"x":2},"link":"x"}', None, None, "not_string"),
    ('{"Author":"ann","Link":"x"}', None, "no_link", "missing_field"),
    ('{"author":"ann","link":"x",}', "not_object", "not_object", "not_object"),
    ('{"author":"ann","n":99999999999999999999,"link":"x"}', None, None, None),
    ('﻿{"author":"ann","link":"x"}', "not_object", "not_object", "not_object"),
    ('{"author":"ann","n":NaN,"link":"x"}', "not_object", "not_object", "not_object"),
    (' \t{"author":["a"],"link":"x"}\r\n', None, None, "not_string"),
    ('{"author":{"n":1,"n":2},"link":"x"}', None, None, "not_string"),
]


@pytest.fixture(scope="module")
def judged(spark):
    data = [(f"k{i:02d}", p) for i, (p, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(data, "row_key string, payload string")
    return {r.row_key: r for r in judge(df).collect()}, df


def test_reasons(judged):
    got, _ = judged
    for i, (payload, flat, route, count) in enumerate(CASES):
        r = got[f"k{i:02d}"]
        assert (r.flatten_reason, r.route_reason, r.count_reason) == (flat, route, count), payload


def test_values_and_authors(spark, judged):
    _, df = judged
    cells = {(r.row_key, r.qualifier): r.value for r in flatten_cells(judge(df)).collect()}
    assert cells[("k17", "author")] == "ann"
    assert cells[("k21", "n")] == "99999999999999999999"
    assert ("k18", "t") in cells and cells[("k18", "t")] == '{"x":1,"x":2}'
    authors = {r.row_key: r.author for r in extract_field(judge(df)).collect()}
    assert authors["k17"] == "ann" and authors["k07"] == ""
    counts = {r.author: r["count"] for r in count_by_field(judge(df)).collect()}
    assert counts == {"ann": 3, "bob": 2, "": 1}


def test_number_rendering(spark):
    df = spark.createDataFrame(
        [("a", '{"n":1.50,"e":1e3,"b":12345678.9,"t":true,"s":"x\\/y","l":[ {"z":1, "a":"x/y"} ]}')],
        "row_key string, payload string",
    )
    cells = {r.qualifier: r.value for r in flatten_cells(judge(df)).collect()}
    assert cells == {
        "n": "1.5",
        "e": "1000.0",
        "b": "1.23456789E7",
        "t": "true",
        "s": "x/y",
        "l": '[{"z":1,"a":"x/y"}]',
    }


def test_parse_once_per_schema(spark):
    df = spark.createDataFrame([("a", "{}")], "row_key string, payload string")
    plan = judge(df).where("count_reason is null")._jdf.queryExecution().optimizedPlan().toString()
    # Once for the entries, once for the author, and once for payloads that are cut because of their size.
    assert plan.count("from_json(") == 3


def test_numbers_have_the_fewest_digits(spark):
    from cellfeed.functions.json import parse_payloads
    from tests.model import java_double

    numbers = [2e23, 1e23, -2e23, 1.4157956038278909e17, 9007199254740993.0, 0.1 + 0.2, 1 / 3, 2e-3, 1e22, -0.0, 12345678.9]
    df = spark.createDataFrame([(i, f'{{"n": {n!r}}}') for i, n in enumerate(numbers)], "i int, payload string")
    got = {r.i: r.entries[0].value for r in parse_payloads(df).collect()}
    assert got == {i: java_double(n) for i, n in enumerate(numbers)}
    # Beyond the range of doubles, and strings that only look like such numbers.
    odd = spark.createDataFrame([('{"a":-1e400,"b":"1.9999999999999998E23","c":"\\"Infinity\\"","d":1e23}',)], "payload string")
    values = [e.value for e in parse_payloads(odd).first().entries]
    assert values == ["-Infinity", "1.9999999999999998E23", '"Infinity"', "1.0E23"]
    nested = spark.createDataFrame([('{"a":[1e400, "Infinity"],"b":1e400,"c":{"x":-1E999}}',)], "payload string")
    assert [e.value for e in parse_payloads(nested).first().entries] == ['[1e400,"Infinity"]', "Infinity", '{"x":-1E999}']


LONG_KEY, LEVELS = "k" * 60_000, 2_500  # 5,000 levels of arrays and objects
DEEP = '{"author":"ann","a":' + '[{"b":' * LEVELS + "1" + "}]" * LEVELS + "}"


def test_payloads_of_any_size(spark):
    whole = {
        "string": '{"author":"' + "x" * 21_000_000 + '"}',
        "levels": DEEP,
        "key": f'{{ "{LONG_KEY}":1, "author": "\\u00e9\\/", "n":1e3, "z":[null], "n":true, "o": {{"x" : [1 ,2]}}, "e":{{}} }}',
        "number": f'{{"{LONG_KEY}":1,"author":7}}',
    }
    broken = [DEEP + "}", DEEP[:-1], DEEP.replace("1", "[1}"), DEEP.replace("1", ""), f"[{whole['number']}]"]
    broken += [whole["number"].replace(*change) for change in (("7", "07"), (":7", " 7"), ("7", "7,"), ("7}", "7} x"), ('k"', 'k\n"'), ("7", "nul"))]
    rows = [*whole.items(), *((f"broken {k}", p) for k, p in enumerate(broken))]
    judged = judge(spark.createDataFrame(rows, "row_key string, payload string").repartition(8)).drop("payload")
    found = {r.row_key: r for r in judged.collect()}
    assert {k for k, r in found.items() if r.flatten_reason is None} == {*whole}
    assert {k: r.count_reason for k, r in found.items() if k in whole} == {"string": None, "levels": None, "key": None, "number": "not_string"}
    entries = {k: {e.key: e.value for e in found[k].entries} for k in whole}
    assert entries["levels"]["a"] == DEEP[20:-1] and len(entries["string"]["author"]) == 21_000_000
    assert entries["key"] == {LONG_KEY: "1", "author": "é/", "z": "[null]", "n": "true", "o": '{"x":[1,2]}', "e": "{}"}


def test_cutting_equals_a_plain_parser(spark):
    import json
    import random

    from cellfeed.functions.json import cut_object

    pick = random.Random(3)

    def value(depth):
        k = pick.randrange(9 if depth < 4 else 6)
        plain = [1, -2.5, 'a"\\b\n', True, None, "é"]
        return plain[k] if k < 6 else [value(depth + 1) for _ in range(pick.randrange(3))] if k < 8 else {pick.choice("abc"): value(depth + 1)}

    def parsed(text):
        try:
            found = json.loads(text)
        except ValueError:
            return None
        return found if isinstance(found, dict) else None

    texts = []
    for _ in range(1000):
        text = json.dumps({pick.choice("abcde"): value(0) for _ in range(pick.randrange(5))}, ensure_ascii=pick.random() < 0.5)
        if pick.random() < 0.6:
            k = pick.randrange(len(text))
            text = text[:k] + pick.choice(["", *'{}",:0[] -']) + text[k + pick.randrange(2) :]
        texts.append(text)
    rows = spark.createDataFrame([*enumerate(texts)], "i int, payload string").select("i", cut_object(F.col("payload")).alias("c")).collect()
    for r in rows:
        shown = r.c and {e.key: json.loads(e.value) if e.type in ("array", "object") else e.value for e in r.c}
        expected = parsed(texts[r.i])
        if expected:
            expected = {k: v if v is None or isinstance(v, (str, list, dict)) else json.dumps(v) for k, v in expected.items()}
        assert (r.c is None) == (expected is None) and (shown or None) == (expected or None), texts[r.i]
