"""Accepted invocations run their jobs; rejected ones touch nothing."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from cellfeed.operators.cells import visible_cells
from cellfeed.plans.dispatch import dispatch, table_locator
from cellfeed.sources.tables import read_cells


def test_dispatch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/in")
    # Made-up feed records.
    with open(f"{root}/in/f.jsonl", "w") as f:
        f.write('{"author":"ann","link":"x"}\n{"author":"bob"}\n{"author":"ann","link":"x"}\nnot json\n')
    runs = spark.createDataFrame(
        [
            (1, "import_lines", ["-t", "raw", "-c", "data:json", "-i", f"{root}/in"]),
            (2, "flatten_json", ["-i", "raw", "-o", "flat", "-c", "data:json"]),
            (3, "count_by_author", ["-t", "raw", "-c", "data:json", "-o", f"{root}/counts"]),
            (4, "flatten_json", ["-i", "raw", "-o", "never", "-c", "data:"]),
            (5, "flatten_json", ["-i", "absent", "-o", "never", "-c", "data:json"]),
        ],
        "run_id bigint, program string, args array<string>",
    )
    reports = dispatch(spark, runs, table_locator(f"{root}/warehouse"))
    assert [(r["run_id"], r["error"] is None) for r in reports] == [(1, True), (2, True), (3, True), (5, False)]
    assert reports[0]["counters"] == {"lines": 4}
    assert reports[1]["counters"] == {"rows": 3, "cols": 3, "valid": 2, "error": 1}
    flat = visible_cells(read_cells(spark, f"{root}/warehouse/flat")).collect()
    assert sorted((r.qualifier, r.value) for r in flat) == [("author", "ann"), ("author", "bob"), ("link", "x")]
    assert not os.path.exists(f"{root}/warehouse/never")
    text = "".join(open(os.path.join(f"{root}/counts", p)).read() for p in os.listdir(f"{root}/counts") if p.startswith("part-"))
    assert text == "ann\t1\nbob\t1\n"


def test_runs_with_one_target_and_names_with_a_namespace(spark, tmp_path_factory):
    from pyspark.sql import functions as F

    from cellfeed.queries import records

    folder = str(tmp_path_factory.mktemp("tables"))
    # Made-up tables.
    spark.createDataFrame([("/in/a", 0, '{"author":"ann"}')], "file_path string, byte_offset long, line string").write.parquet(f"{folder}/feed_lines.parquet")
    spark.createDataFrame([("k", "data", "json", '{"author":"ann"}', 1)], "row_key string, family string, qualifier string, value string, version long").write.parquet(f"{folder}/cell_store.parquet")
    count = ["-t", "feeds_raw", "-c", "data:json", "-o", "/out/counts"]
    runs = [
        (1, "count_by_author", count), (2, "count_by_author", count),
        (3, "flatten_json", ["-i", "feeds_raw", "-o", "ns:flat", "-c", "data:json"]),
        (4, "import_lines", ["-t", "ns:raw", "-c", "data:json", "-i", "/in"]), (5, "flatten_json", ["-i", "ns:none", "-o", "x", "-c", "data:json"]),
    ]
    jobs = spark.createDataFrame(runs, "run_id long, program string, args array<string>").withColumn("submitted_at", F.current_timestamp())
    jobs.write.parquet(f"{folder}/job_runs.parquet")
    found = {r.run_id: (r.outcome, r.lines, r.valid) for r in records.run_submitted_jobs(spark, folder).collect()}
    assert found == {1: ("done", None, 1), 2: ("done", None, 1), 3: ("done", None, 1), 4: ("done", 1, None), 5: ("no_source", None, None)}


def _tables(spark, folder, runs):
    from pyspark.sql import functions as F

    # Made-up tables.
    lines = [("/in/a/1", 0, '{"author":"ann"}'), ("/in/a/1", 17, '{"author":"ann"}'), ("/in/ab", 0, "x"), ("/in/b", 0, "y")]
    spark.createDataFrame(lines, "file_path string, byte_offset long, line string").write.parquet(f"{folder}/feed_lines.parquet")
    cells = [
        ("k", "data", "json", '{"author":"old"}', 1), ("k", "data", "json", '{"author":"bob","link":"x"}', 2),
        ("l", "data", "json", '{"author":"Ann"}', 1), ("m", "data", "json", '{"author":"bob"}', 1), ("n", "data", "json", "no", 1),
        ("k", "other", "json", '{"author":"cy"}', 1),
    ]
    spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, version long").write.parquet(f"{folder}/cell_store.parquet")
    jobs = spark.createDataFrame(runs, "run_id long, program string, args array<string>").withColumn("submitted_at", F.current_timestamp())
    jobs.write.parquet(f"{folder}/job_runs.parquet")
    return folder


def test_the_number_of_passes_does_not_grow_with_the_runs(spark, tmp_path_factory):
    from cellfeed.queries import records

    def passes(count):
        runs = []
        for i in range(count):
            runs.append((2 * i, "count_by_author", ["-t", "feeds_raw", "-c", "data:json", "-o", f"/out/{i}"]))
            runs.append((2 * i + 1, "import_lines", ["-t", f"raw{i}", "-c", "data:json", "-i", "/in"]))
        folder = _tables(spark, str(tmp_path_factory.mktemp("tables")), runs)
        group = f"runs-{count}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert {r.outcome for r in records.run_submitted_jobs(spark, folder).collect()} == {"done"}
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    few, many = passes(1), passes(12)
    assert 0 < many < 2 * few
