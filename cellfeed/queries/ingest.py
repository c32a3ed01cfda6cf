"""Reading, keying and importing feed lines and raw feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellfeed.functions.keys import content_key
from cellfeed.functions.text import split_lines
from cellfeed.operators.cells import visible_cells
from cellfeed.plans.importing import import_counters as import_counter_report
from cellfeed.plans.importing import import_lines as import_cells
from cellfeed.plans.importing import run_import
from cellfeed.plans.records import count_by_field, judge, run_flatten, run_route
from cellfeed.queries.inputs import DROP_FOLDER, table
from cellfeed.sources import files as file_source
from cellfeed.sources.tables import read_cells, write_new
from cellfeed.workspace import new_folder


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw feed files: file_path, line_no, line."""
    return file_source.read_lines(table(spark, data_dir, "feed_files"), DROP_FOLDER)


LINE_KEYS_SQL = "SELECT DISTINCT file_path, byte_offset, md5(line) AS row_key FROM feed_lines"


def line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content key of the line at every (file_path, byte_offset); copies count once."""
    lines = table(spark, data_dir, "feed_lines").select("file_path", "byte_offset", "line").distinct()
    return lines.select("file_path", "byte_offset", content_key("line").alias("row_key"))


DUPLICATE_LINES_SQL = """
SELECT md5(line) AS row_key, line, count(*) AS rows, count(DISTINCT file_path) AS files
FROM feed_lines GROUP BY line HAVING count(*) > 1
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines occurring in more than one row, with row and distinct file counts."""
    lines = table(spark, data_dir, "feed_lines")
    per_file = lines.groupBy("line", "file_path").agg(F.count("*").alias("n"))
    per_line = per_file.groupBy("line").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("*").cast("bigint").alias("files")
    )
    return per_line.where(F.col("rows") > 1).select(
        content_key("line").alias("row_key"), "line", "rows", "files"
    )


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed file: read, compressed, decompressed size, lines and bad lines."""
    status = file_source.with_file_status(table(spark, data_dir, "feed_files"), DROP_FOLDER)
    lines = F.when(F.col("read"), split_lines(F.col("data"))).otherwise(F.array().cast("array<binary>"))
    bad = F.filter(lines, lambda raw: ~F.is_valid_utf8(raw.cast("string")))
    return status.select(
        "file_path",
        "read",
        "compressed",
        F.when(F.col("read"), F.length("data").cast("bigint")).alias("bytes"),
        F.size(lines).cast("bigint").alias("lines"),
        F.size(bad).cast("bigint").alias("bad_lines"),
    )


def undecodable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of raw feed files that held invalid UTF-8, written to a quarantine table."""
    lines = file_source.file_lines(table(spark, data_dir, "feed_files"), DROP_FOLDER)
    quarantine = new_folder(spark, "quarantine")
    write_new(lines.where(~F.col("valid")).select("file_path", "line_no", "line"), quarantine)
    return spark.read.parquet(quarantine)


def _visible_import(spark: SparkSession, raw: str) -> DataFrame:
    return visible_cells(read_cells(spark, raw)).select("row_key", "family", "qualifier", "value")


IMPORTED_LINES_SQL = """
SELECT DISTINCT md5(line) AS row_key, 'data' AS family, 'json' AS qualifier, line AS value
FROM feed_lines
"""


def import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every feed line into a new raw cell table; return its visible rows."""
    raw = new_folder(spark, "raw")
    run_import(table(spark, data_dir, "feed_lines"), raw)
    return _visible_import(spark, raw)


def import_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed files and import their decoded lines into a new raw cell table."""
    raw = new_folder(spark, "raw")
    run_import(read_lines(spark, data_dir), raw)
    return _visible_import(spark, raw)


IMPORT_COUNTERS_SQL = "SELECT count(*) AS lines, count(DISTINCT line) AS stored FROM feed_lines"


def import_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The import job's counters over feed_lines: lines read and rows stored."""
    return import_counter_report(table(spark, data_dir, "feed_lines"))


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of feed_lines and an estimate of the rows an import would store."""
    return table(spark, data_dir, "feed_lines").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("line", 0.005).cast("double").alias("distinct"),
    )


def _count_authors(lines: DataFrame) -> DataFrame:
    cells = import_cells(lines).select("row_key", F.col("value").alias("payload"))
    return count_by_field(judge(cells))


def count_authors_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the distinct feed records among fresh feed lines (import and count)."""
    return _count_authors(table(spark, data_dir, "feed_lines"))


def count_authors_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the distinct feed records among raw feed files (read, import, count)."""
    return _count_authors(read_lines(spark, data_dir))


def flatten_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import fresh feed lines, then flatten the raw table; return the flattened table."""
    raw, flat, rejected = (new_folder(spark, n) for n in ("raw", "flat", "flat-rejects"))
    run_import(table(spark, data_dir, "feed_lines"), raw)
    run_flatten(read_cells(spark, raw), flat, rejected)
    return visible_cells(read_cells(spark, flat)).select("row_key", "family", "qualifier", "value")


def route_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import fresh feed lines, then route the raw table; return both routed tables."""
    raw, info, link, rejected = (new_folder(spark, n) for n in ("raw", "info", "link", "route-rejects"))
    run_import(table(spark, data_dir, "feed_lines"), raw)
    run_route(read_cells(spark, raw), info, link, rejected)
    parts = [
        visible_cells(read_cells(spark, where)).select(
            F.lit(target).alias("target"), "row_key", "family", "qualifier", "value"
        )
        for target, where in (("info", info), ("link", link))
    ]
    return parts[0].unionByName(parts[1])
