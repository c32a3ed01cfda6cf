"""Job runs end to end: reruns, resumed imports, the single sorted text file."""

from __future__ import annotations

import glob
import tempfile

import pytest

from cellfeed.operators.cells import visible_cells
from cellfeed.plans.records import run_count
from cellfeed.sources.tables import append_cells, read_cells
from tests.helpers import rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_upsert_rules(spark):
    cells = spark.createDataFrame(
        [
            ("01", "data", "title", "old", 1),
            ("01", "data", "author", "ann", 1),
            ("01", "data", "title", "new", 2),
            ("01", "meta", "title", "other", 1),
            ("02", "data", "author", "bob", 2),
            ("02", "data", "author", "bob", 2),
            ("03", "data", "json", "a", 5),
            ("03", "data", "json", "b", 5),
            ("04", "data", "json", "", 9),
        ],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    path = f"{_scratch()}/cells"
    append_cells(cells, path)
    append_cells(cells.where("row_key = '01'"), path)
    got = rows(visible_cells(read_cells(spark, path)))
    assert got == sorted(
        [
            ("01", "data", "author", "ann", 1),
            ("01", "data", "title", "new", 2),
            ("01", "meta", "title", "other", 1),
            ("02", "data", "author", "bob", 2),
            ("03", "data", "json", "b", 5),
            ("04", "data", "json", "", 9),
        ],
        key=repr,
    )


def test_count_file(spark):
    # Made-up records whose authors test byte order, spaces, tabs and quotes.
    authors = ["", " s ", "Z", 'a\\"q', "b", "é", "～", "😀", "tab\\there", "b"]
    cells = spark.createDataFrame(
        [(f"k{i}", "data", "json", '{"author":"%s","link":"x"}' % a, 1) for i, a in enumerate(authors)],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    out = f"{_scratch()}/counts"
    result = run_count(cells, out, f"{_scratch()}/rejects")
    files = [f for f in glob.glob(f"{out}/part-*")]
    assert len(files) == 1
    data = open(files[0], "rb").read().decode("utf-8")
    assert data == "\t1\n s \t1\nZ\t1\na\"q\t1\nb\t2\ntab\there\t1\né\t1\n～\t1\n😀\t1\n"
    assert result.counters == {"rows": 10, "cols": 10, "valid": 10, "error": 0}
    with pytest.raises(Exception):
        run_count(cells, out, f"{_scratch()}/rejects")
