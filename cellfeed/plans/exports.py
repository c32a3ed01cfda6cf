"""Exporting routed records as JSON lines, ready for another import."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cellfeed.functions.json import quoted
from cellfeed.operators.cells import visible_cells
from cellfeed.workspace import stored

def record_lines(*tables: DataFrame) -> DataFrame:
    """row_key, record: the cells that each row has in any of the tables, as one JSON object.

    Every value is a string, since cells hold only text.  Members stand in the
    order of their names' UTF-8 bytes; a qualifier that several tables hold
    for a row has its value from the newest cell.
    """
    cells = visible_cells(reduce(DataFrame.unionByName, tables))
    members = F.array_sort(F.collect_list(F.struct("qualifier", "value")))
    shown = F.transform(members, lambda m: F.concat(quoted(m["qualifier"]), F.lit(":"), quoted(m["value"])))
    return cells.groupBy("row_key").agg(F.concat(F.lit("{"), F.array_join(shown, ","), F.lit("}")).alias("record"))


def export_records(path: str, *tables: DataFrame) -> DataFrame:
    """Write :func:`record_lines` as text files below the new folder ``path``; return them with their row keys."""
    lines = stored(record_lines(*tables), "record-lines")
    lines.select("record").write.mode("errorifexists").text(path)
    return lines
