"""Reports and jobs over the stored feed records (the data:json column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellfeed.functions.keys import escape_bytes
from cellfeed.operators import records as rec
from cellfeed.operators import sketches
from cellfeed.operators.cells import visible_cells
from cellfeed.operators.numbering import sort_and_number
from cellfeed.operators.requests import resolve_requests
from cellfeed.plans.exports import export_records
from cellfeed.plans.records import (
    count_by_field,
    extract_field,
    flatten_cells,
    route_link,
    run_count,
    run_flatten,
    run_route,
)
from cellfeed.plans.together import run_reports
from cellfeed.queries.inputs import cell_store, judged, scanned, table
from cellfeed.sources.tables import read_cells, read_output
from cellfeed.workspace import new_folder

_CELLS = ["row_key", "family", "qualifier", "value"]


def parse_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored payload as a map of top-level key to value text (null for non-objects)."""
    return rec.fields_map(rec.parse_records(scanned(spark, data_dir), value="payload"))


def record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored record's reject reason under flatten, route and count (null = accepted)."""
    return judged(spark, data_dir).select("row_key", "flatten_reason", "route_reason", "count_reason")


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flatten job into a new table; return its visible cells."""
    flat, rejected = new_folder(spark, "flat"), new_folder(spark, "flat-rejects")
    run_flatten(cell_store(spark, data_dir), flat, rejected)
    return visible_cells(read_cells(spark, flat)).select(*_CELLS)


def flatten_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.rejects(judged(spark, data_dir), "flatten_reason")


def _routed(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    info, link, rejected = (new_folder(spark, n) for n in ("info", "link", "route-rejects"))
    run_route(cell_store(spark, data_dir), info, link, rejected)
    where = info if target == "info" else link
    return visible_cells(read_cells(spark, where)).select(*_CELLS)


def route_json_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job; return the visible info table."""
    return _routed(spark, data_dir, "info")


def route_json_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job; return the visible link table."""
    return _routed(spark, data_dir, "link")


def export_routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the records, then export info and link cells together as one JSON line for each record."""
    info, link, rejected = (new_folder(spark, n) for n in ("info", "link", "route-rejects"))
    run_route(cell_store(spark, data_dir), info, link, rejected)
    return export_records(new_folder(spark, "exported"), read_output(spark, info), read_output(spark, link))


def route_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.rejects(judged(spark, data_dir), "route_reason")


def count_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the author count job (text file and rejects); return the counts."""
    result = run_count(
        cell_store(spark, data_dir), new_folder(spark, "author-counts"), new_folder(spark, "count-rejects")
    )
    return result.outputs["frame"]


def count_by_author_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.rejects(judged(spark, data_dir), "count_reason")


def write_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the author count job; return line_no and line of its text file, one row for each author.

    The rows come from the sort that wrote the file, since an author may hold a line break.
    """
    folders = new_folder(spark, "author-counts"), new_folder(spark, "count-rejects")
    return run_count(cell_store(spark, data_dir), *folders).outputs["lines"]


def extract_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_field(judged(spark, data_dir), "author")


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level key: records holding it and how many hold each JSON type."""
    parsed = rec.parse_records(scanned(spark, data_dir), value="payload", types=True)
    return rec.field_census(parsed)


def _accepted_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return judged(spark, data_dir).where(F.col("flatten_reason").isNull())


def to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flattened record as one sparse row: a map of qualifier to value.

    Built from the parsed record itself, so no shuffle regroups its cells.
    """
    return _accepted_flatten(spark, data_dir).select(
        "row_key", F.lit("data").alias("family"), F.map_from_entries("entries").alias("columns")
    )


# Fields pivoted into columns by the wide view of flattened records.
WIDE_FIELDS = ["author", "link", "title", "updated"]


def to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened records with one column per chosen field (null when absent)."""
    m = F.map_from_entries("entries")
    return _accepted_flatten(spark, data_dir).select(
        "row_key", *[m.getItem(q).alias(q) for q in WIDE_FIELDS]
    )


def escape_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payloads as printable ASCII with \\xHH byte escapes."""
    return scanned(spark, data_dir).select("row_key", escape_bytes("payload").alias("escaped"))


def legacy_flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened cells for readers of the escaped form: payload bytes are escaped before parsing."""
    return flatten_cells(judged(spark, data_dir, legacy=True))


def legacy_count_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author counts for readers of the escaped form: payload bytes are escaped before parsing."""
    return count_by_field(judged(spark, data_dir, legacy=True))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.reject_summary(judged(spark, data_dir))


def flatten_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.job_counters(judged(spark, data_dir), "flatten_reason")


def route_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.job_counters(judged(spark, data_dir), "route_reason")


def count_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.job_counters(judged(spark, data_dir), "count_reason")


def count_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed records per link value text."""
    links = route_link(judged(spark, data_dir))
    return links.groupBy(F.col("value").alias("link")).agg(F.count("*").alias("records"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct author strings (HyperLogLog++, 1% relative s.d.)."""
    authors = extract_field(judged(spark, data_dir), "author")
    return authors.agg(F.approx_count_distinct("author", 0.01).cast("double").alias("authors"))


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors holding at least 1% of the counted records, with estimated counts."""
    authors = extract_field(judged(spark, data_dir), "author")
    return sketches.heavy_hitters(authors, "author", share=0.01)


def run_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted invocation checked and resolved to program tables and column."""
    return resolve_requests(table(spark, data_dir, "job_runs"))


# The name by which submitted runs call the stored cell table.
STORE_NAME = "feeds_raw"


def run_submitted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every accepted invocation on the feed lines and the cell store; report outcomes and counters."""
    tables = {STORE_NAME: cell_store(spark, data_dir)}
    runs, lines = table(spark, data_dir, "job_runs"), table(spark, data_dir, "feed_lines")
    return run_reports(runs, lines, tables, new_folder(spark, "submitted"))
