"""Judging feed records: parse, classify for each job, explode into cells.

Every scanned record (row_key, payload) is parsed once.  The three jobs judge
it differently:

* flatten accepts any object with at least one key and no top-level null;
* route also needs a ``link`` key and at least one other key;
* count needs a top-level ``author`` that is a JSON string.

Reject reasons are chosen by the first rule that matches, in the order
listed in :data:`REASONS`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from cellfeed.functions.json import has_key, entry_value, parse_payloads

# Reject reason codes of each job, in the order the rules are tried.
REASONS = {
    "flatten": ["not_object", "null_value", "empty_object"],
    "route": ["not_object", "null_value", "empty_object", "no_info", "no_link"],
    "count": ["not_object", "missing_field", "not_string"],
}


def parse_records(
    scanned: DataFrame, value: str = "value", field: str | None = "author", types: bool = False
) -> DataFrame:
    """row_key, payload, entries (null for non-objects) and, with a field, ``{field}_is_string``."""
    df = scanned.withColumnRenamed(value, "payload") if value != "payload" else scanned
    return parse_payloads(df, "payload", "entries", field=field, types=types)


def flatten_reason(entries: Column) -> Column:
    return (
        F.when(entries.isNull(), "not_object")
        .when(F.exists(entries, lambda e: e["value"].isNull()), "null_value")
        .when(F.size(entries) == 0, "empty_object")
    )


def route_reason(entries: Column, link: str = "link") -> Column:
    only_link = (F.size(entries) == 1) & has_key(entries, link)
    return (
        F.when(entries.isNull(), "not_object")
        .when(F.exists(entries, lambda e: e["value"].isNull()), "null_value")
        .when(F.size(entries) == 0, "empty_object")
        .when(only_link, "no_info")
        .when(~has_key(entries, link), "no_link")
    )


def count_reason(entries: Column, is_string: Column, field: str = "author") -> Column:
    missing = ~has_key(entries, field) | entry_value(entries, field).isNull()
    return (
        F.when(entries.isNull(), "not_object")
        .when(missing, "missing_field")
        .when(~is_string, "not_string")
    )


def classify(parsed: DataFrame, field: str | None = "author", link: str = "link") -> DataFrame:
    """Add flatten_reason, route_reason and, with a field, count_reason (null when accepted)."""
    e = F.col("entries")
    reasons = {"flatten_reason": flatten_reason(e), "route_reason": route_reason(e, link)}
    if field is not None:
        reasons["count_reason"] = count_reason(e, F.col(f"{field}_is_string"), field)
    return parsed.withColumns(reasons)


def fields_map(parsed: DataFrame) -> DataFrame:
    """row_key and ``fields``: each top-level key to its value text (null for non-objects)."""
    return parsed.select("row_key", F.map_from_entries("entries").alias("fields"))


def explode_fields(
    records: DataFrame, family: str | Column, keep=None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One cell per top-level key: (row_key, family, qualifier=key, value=text).

    ``keep`` optionally selects which entries become cells; ``carry`` names
    columns passed through to every cell (a write's version, for instance).
    """
    entries = F.col("entries")
    if keep is not None:
        entries = F.filter(entries, keep)
    return records.select(
        "row_key", F.lit(family).alias("family"), *carry, F.inline(entries)
    ).select(
        "row_key", "family", F.col("key").alias("qualifier"), "value", *carry
    )


def rejects(classified: DataFrame, reason: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """row_key, reason, payload and the columns ``carry`` for each record refused by one job."""
    return classified.where(F.col(reason).isNotNull()).select(
        "row_key", F.col(reason).alias("reason"), "payload", *carry
    )


def job_counters(classified: DataFrame, reason: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, cols, valid, error of one job over the scanned rows (one column read), for each value of ``by``."""
    return classified.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count("*").alias("cols"),
        F.count_if(F.col(reason).isNull()).alias("valid"),
        F.count_if(F.col(reason).isNotNull()).alias("error"),
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """job, reason, records for every reject reason that occurs."""
    jobs = F.array(
        *[
            F.struct(F.lit(job).alias("job"), F.col(f"{job}_reason").alias("reason"))
            for job in ("flatten", "route", "count")
        ]
    )
    return (
        classified.select(F.inline(jobs))
        .where(F.col("reason").isNotNull())
        .groupBy("job", "reason")
        .agg(F.count("*").alias("records"))
    )


def field_census(parsed: DataFrame) -> DataFrame:
    """Per top-level key: records holding it and how many hold each JSON type.

    Needs records parsed with ``types=True``; non-objects take no part.
    """
    cells = parsed.where(F.col("entries").isNotNull()).select(F.inline("entries"))

    def typed(name: str) -> Column:
        return F.count_if(F.col("type") == name).alias(name + "s")

    return cells.groupBy(F.col("key").alias("field")).agg(
        F.count("*").alias("records"),
        typed("string"),
        typed("number"),
        typed("boolean"),
        F.count_if(F.col("type") == "null").alias("nulls"),
        typed("array"),
        typed("object"),
    )
