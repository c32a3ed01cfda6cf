"""Exported records import and flatten to the cells they came from."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cellfeed.plans.exports import record_lines
from cellfeed.plans.records import flatten_cells, judge
from cellfeed.queries import records


def test_exports_flatten_to_the_routed_cells(spark, sf):
    exported = records.export_routed_records(spark, sf)
    again = flatten_cells(judge(exported.withColumnRenamed("record", "payload"))).select("row_key", "qualifier", "value")
    routed = records.route_json_info(spark, sf).unionByName(records.route_json_link(spark, sf)).select("row_key", "qualifier", "value")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, routed.collect()))


def test_text_of_a_record(spark):
    odd = 'q"\\/' + "".join(map(chr, range(0x20))) + "\x7fé🎉"  # made-up text with every control character
    rows = [("k", "data", "é", odd, 1), ("k", "data", "z", "old", 1), ("k", "data", "z", "1", 2), ("k", "data", "", "{}", 1)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")
    (line,) = record_lines(cells.where("qualifier = ''"), cells.where(F.col("qualifier") != "")).collect()
    assert json.loads(line.record) == {"": "{}", "z": "1", "é": odd} and list(json.loads(line.record)) == ["", "z", "é"]
    assert line.record.startswith('{"":"{}","z":"1","é":"q\\"\\\\/\\u0000') and "\\b\\t\\n\\u000B\\f\\r\\u000E" in line.record
