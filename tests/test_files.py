"""Raw feed files: line reader rules checked against the plain-Python model."""

from __future__ import annotations

import bz2
import gzip
import os
import tempfile
import time

import pandas as pd
import pytest

from cellfeed.queries import ingest
from cellfeed.sources.files import file_lines, gunzip, read_folder
from tests import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def files(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, pd.read_parquet(f"{folder}/feed_files.parquet")


def test_read_lines(spark, files):
    folder, pdf = files
    expected = []
    for path, content in zip(pdf.file_path, pdf.content):
        lines = model.file_lines(path, bytes(content))
        for no, text, _ in lines or []:
            expected.append((path, no, text))
    got = [tuple(r) for r in ingest.read_lines(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_file_line_counts_and_quarantine(spark, files):
    folder, pdf = files
    counts = {r.file_path: r for r in ingest.file_line_counts(spark, folder).collect()}
    bad = set()
    for path, content in zip(pdf.file_path, pdf.content):
        lines = model.file_lines(path, bytes(content))
        r = counts[path]
        assert r.read == (lines is not None)
        assert r.compressed == path.endswith(".gz")
        if lines is None:
            assert (r.bytes, r.lines, r.bad_lines) == (None, 0, 0)
        else:
            size = len(gzip.decompress(bytes(content)) if path.endswith(".gz") else bytes(content))
            assert (r.bytes, r.lines) == (size, len(lines))
            assert r.bad_lines == sum(1 for _, _, ok in lines if not ok)
            bad |= {(path, no, text) for no, text, ok in lines if not ok}
    got = {tuple(r) for r in ingest.undecodable_lines(spark, folder).collect()}
    assert got == bad


def test_folder_reader(spark):
    # Hand-made files: BOM, mixed breaks, an invalid byte, two compressed files, a hidden file, a hidden parent.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/_stage/in"
    os.makedirs(f"{root}/d")
    files = {
        "a.txt": b"\xef\xbb\xbfbom\r\ncr\rlf\n\nbad\xff\nlast",
        "b.gz": gzip.compress(b"gz\n"),
        "c.bz2": bz2.compress(b"bz\n"),
        "_hidden": b"hid\n",
    }
    for name, content in files.items():
        with open(f"{root}/d/{name}", "wb") as f:
            f.write(content)
    got = sorted(r.line for r in read_folder(spark, root).collect())
    assert got == sorted(["bom", "cr", "lf", "", "bad\ufffd", "last", "gz", "bz"])


def file_table(spark, *rows):
    return spark.createDataFrame(list(rows), "file_path string, content binary")


def test_hidden_names_count_below_the_root_only(spark):
    files = file_table(spark, ("file:/x/_stage/in/a", b"one\ntwo"), ("file:///x/_stage/in/.b/c", b"three"))
    assert [r.line for r in file_lines(files, "/x/_stage/in").orderBy("line_no").collect()] == ["one", "two"]


def test_last_line_of_one_byte_0x85(spark):
    assert file_lines(file_table(spark, ("/x/a", b"one\n\x85")), "/x").count() == 2


def test_gzip_members_and_damage(spark):
    two = gzip.compress(b"a\n") + gzip.compress(b"b\n") + b"trailing"
    assert sorted(r.line for r in file_lines(file_table(spark, ("/x/a.gz", two)), "/x").collect()) == ["a", "b"]
    with pytest.raises(Exception, match="ends before its content"):
        file_lines(file_table(spark, ("/x/a.gz", gzip.compress(b"a" * 999)[:-12])), "/x").collect()


def test_gzip_time_grows_with_size():
    """20,000 members take about ten times as long as 2,000; copying the rest for each would take a hundred times."""
    member = gzip.compress(os.urandom(1_000))

    def seconds(members: int) -> float:
        data, times = member * members, []
        for _ in range(3):
            start = time.perf_counter()
            assert len(gunzip(data)) == 1_000 * members
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(20_000) < 40 * seconds(2_000)


def test_hidden_names_that_look_like_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/_in 1"
    for name in ("a", "_x=1", "k=2/b", "_k=3/c", ".d=4", "e/_f=5/g"):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as f:
            f.write(name)
    assert sorted(r.line for r in read_folder(spark, root).collect()) == ["a", "k=2/b"]
    assert [r.line for r in read_folder(spark, f"{root}/k=*").collect()] == ["k=2/b"]
    assert [r.line for r in read_folder(spark, f"{root}/a").collect()] == ["a"]


def test_replacement_per_maximal_subpart(spark):
    df = spark.createDataFrame(
        [("/x/f", b"a\xed\xa0\x80b\n\xef\xbf\xbd\n\xc3(\xf0\x9f\x98")], "file_path string, content binary"
    )
    got = [(r.line, r.valid) for r in file_lines(df, "/x/").orderBy("line_no").collect()]
    assert got == [("a���b", False), ("�", True), ("�(�", False)]
