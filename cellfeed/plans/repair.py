"""Repair of flattened tables that hold byte escapes instead of the feeds' own text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellfeed.functions.json import quoted, resolve_escapes
from cellfeed.functions.keys import unescape_bytes
from cellfeed.schemas import CELL_IDENTITY
from cellfeed.sources.tables import write_new


def repaired_text(text: Column) -> Column:
    """The text behind byte escapes and, inside these, JSON string escapes."""
    return resolve_escapes(unescape_bytes(text))


def repaired_value(value: Column) -> Column:
    """As :func:`repaired_text`; in an array or object, for each key and string inside.

    Payloads were cut at every quotation mark, so no string inside holds one,
    and only arrays and objects do.
    """
    parts = F.regexp_extract_all(value, F.lit(r'"[^"]*+"|[^"]++'), 0)
    inner = lambda part: F.replace(F.replace(part, F.lit('"'), F.lit("")), F.lit("\\\\"), F.lit("\\"))
    mended = F.transform(parts, lambda p: F.when(p.startswith('"'), quoted(repaired_text(inner(p)))).otherwise(p))
    return F.when(value.contains('"'), F.array_join(mended, "")).otherwise(repaired_text(value))


def repaired_cells(cells: DataFrame) -> DataFrame:
    """The cells with readable qualifiers and values; of cells that get the same identity, the greatest value stays."""
    clean = cells.select("row_key", "family", repaired_text(F.col("qualifier")).alias("qualifier"), repaired_value(F.col("value")).alias("value"))
    return clean.groupBy(*CELL_IDENTITY).agg(F.max("value").alias("value"))


def migrate_escaped_table(cells: DataFrame, path: str) -> DataFrame:
    """Write :func:`repaired_cells` to the new table ``path`` and return its cells."""
    write_new(repaired_cells(cells), path)
    return cells.sparkSession.read.parquet(path)
