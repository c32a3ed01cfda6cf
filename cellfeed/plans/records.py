"""Flatten, route and count: the jobs that parse stored feed records.

All three scan one column (``family:qualifier``) of a cell table, take the
newest value per row, parse it once and judge it (see
:mod:`cellfeed.operators.records`).  Nothing after the newest-version step
needs a shuffle except the author count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from cellfeed.functions.json import entry_value, parse_payloads
from cellfeed.functions.keys import escape_bytes
from cellfeed.operators.cells import scan_column
from cellfeed.operators.numbering import sort_and_number
from cellfeed.operators.records import (
    classify,
    explode_fields,
    job_counters,
    parse_records,
    rejects,
)
from cellfeed.sources.tables import append_cells, write_new
from cellfeed.sources.text_output import write_sorted_text


def scan_records(cells: DataFrame, family: str = "data", qualifier: str = "json") -> DataFrame:
    """row_key, payload: the newest value of the column for every row that has it."""
    return scan_column(cells, family, qualifier).select(
        "row_key", F.col("value").alias("payload")
    )


def legacy_payloads(scanned: DataFrame) -> DataFrame:
    """Payloads in their escaped form: every unprintable byte spelled out, backslashes literal.

    Each byte outside printable ASCII, and each backslash, becomes ``\\xHH``;
    doubling the backslashes makes the parser read them as plain characters.
    """
    escaped = F.regexp_replace(escape_bytes("payload"), r"\\", r"\\\\")
    return scanned.select("row_key", "payload", escaped.alias("parse_text"))


def judge(scanned: DataFrame, field: str | None = "author", link: str = "link", legacy: bool = False) -> DataFrame:
    """Parsed and classified records: row_key, payload, entries and each job's reason.

    Telling a string from other values of ``field`` takes a parse of its own;
    flatten and route pass None and do without it.
    """
    if legacy:
        # The stored payload stays for reject reports; the rewritten text is parsed.
        parsed = parse_payloads(legacy_payloads(scanned), "parse_text", "entries", field=field)
        parsed = parsed.drop("parse_text")
    else:
        parsed = parse_records(scanned, value="payload", field=field)
    return classify(parsed, field, link)


def judge_typed(scanned: DataFrame, link: str = "link") -> DataFrame:
    """As :func:`judge` for flatten and route, with each value a struct of its text and JSON type."""
    judged = classify(parse_records(scanned, value="payload", field=None, types=True), None, link)
    typed = lambda e: F.struct(e["key"].alias("key"), F.struct(e["value"].alias("text"), e["type"].alias("type")).alias("value"))
    return judged.withColumn("entries", F.transform("entries", typed))


# ---------------------------------------------------------------- flatten

def flatten_cells(classified: DataFrame, family: str | Column = "data", carry: tuple[str, ...] = ()) -> DataFrame:
    """One cell per top-level key of every record the flatten job accepts."""
    return explode_fields(classified.where(F.col("flatten_reason").isNull()), family, carry=carry)


# ---------------------------------------------------------------- route

def route_info(classified: DataFrame, family: str | Column = "data", link: str = "link",
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Info cells: every key but ``link``, for accepted and ``no_link`` records."""
    keep = F.col("route_reason").isNull() | (F.col("route_reason") == "no_link")
    return explode_fields(
        classified.where(keep), family, keep=lambda e: e["key"] != F.lit(link), carry=carry
    )


def route_link(classified: DataFrame, family: str | Column = "data", link: str = "link",
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Link cells: the ``link`` key of every fully accepted record."""
    return explode_fields(
        classified.where(F.col("route_reason").isNull()),
        family,
        keep=lambda e: e["key"] == F.lit(link),
        carry=carry,
    )


# ---------------------------------------------------------------- count

def counted_field(field: str = "author") -> Column:
    """The string value of ``field`` of a judged record; null for records that the count refuses."""
    return F.when(F.col("count_reason").isNull(), entry_value("entries", field))


def extract_field(classified: DataFrame, field: str = "author") -> DataFrame:
    """row_key and the string value of ``field`` for every record the count accepts."""
    return classified.where(F.col("count_reason").isNull()).select("row_key", counted_field(field).alias(field))


def count_by_field(classified: DataFrame, field: str = "author") -> DataFrame:
    """Records per distinct value of ``field``; partial counts are combined map-side."""
    return extract_field(classified, field).groupBy(field).agg(F.count("*").alias("count"))


def count_line(field: str = "author") -> Column:
    """A count as text: ``value<TAB>count``."""
    return F.concat(F.col(field), F.lit("\t"), F.col("count").cast("string"))


def count_lines(counts: DataFrame, field: str = "author") -> tuple[DataFrame, DataFrame]:
    """The counts as sorted text lines ``value<TAB>count``: (sorted lines, numbered lines).

    Order is by the value's UTF-8 bytes compared unsigned, Spark's string order.
    """
    lines = counts.select(field, "count", count_line(field).alias("line"))
    sorted_lines, numbered = sort_and_number(lines, [field])
    return sorted_lines, numbered.select("line_no", "line")


# ---------------------------------------------------------------- job runs

@dataclass
class JobResult:
    counters: dict
    outputs: dict


def _counters(classified: DataFrame, reason: str) -> dict:
    row = job_counters(classified, reason).first()
    return row.asDict()


def run_flatten(cells: DataFrame, target: str, reject_table: str, family: str = "data",
                qualifier: str = "json", version: int | None = None) -> JobResult:
    """Flatten the column into ``target`` (keyed upsert) and write the rejects."""
    classified = judge(scan_records(cells, family, qualifier), field=None).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_cells(flatten_cells(classified, family), target, version)
        rejects(classified, "flatten_reason").write.mode("append").parquet(reject_table)
        counters = _counters(classified, "flatten_reason")
    finally:
        classified.unpersist()
    return JobResult(counters, {"cells": target, "rejects": reject_table})


def run_route(cells: DataFrame, info_table: str, link_table: str, reject_table: str,
              family: str = "data", qualifier: str = "json", link: str = "link",
              version: int | None = None) -> JobResult:
    """Route the column: one scan feeds the info table, then the link table, then rejects."""
    classified = judge(scan_records(cells, family, qualifier), field=None, link=link).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        append_cells(route_info(classified, family, link), info_table, version)
        append_cells(route_link(classified, family, link), link_table, version)
        rejects(classified, "route_reason").write.mode("append").parquet(reject_table)
        counters = _counters(classified, "route_reason")
    finally:
        classified.unpersist()
    return JobResult(counters, {"info": info_table, "link": link_table, "rejects": reject_table})


def run_count(cells: DataFrame, output: str, reject_table: str, family: str = "data",
              qualifier: str = "json", field: str = "author") -> JobResult:
    """Count records per author into one sorted text file; write the rejects.

    The text write fails when ``output`` exists.  ``outputs["frame"]`` holds
    the counts as written (read from the checkpointed sort, not recomputed), and
    ``outputs["lines"]`` the file's lines with their numbers.
    """
    classified = judge(scan_records(cells, family, qualifier), field=field).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        sorted_lines, numbered = count_lines(count_by_field(classified, field), field)
        write_sorted_text(sorted_lines, output)
        write_new(rejects(classified, "count_reason"), reject_table)
        counters = _counters(classified, "count_reason")
    finally:
        classified.unpersist()
    frame = sorted_lines.select(field, "count")
    return JobResult(counters, {"counts": output, "rejects": reject_table, "frame": frame, "lines": numbered})
