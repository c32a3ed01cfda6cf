"""Operators over long-format cell tables (row_key, family, qualifier, value, version).

Newest-version-wins is an aggregate of ``max(struct(version, value))`` per
identity: versions compare first, then values in unsigned UTF-8 byte order,
which is Spark's default string order.  The aggregate is split into partial
and final steps, so a cell with very many versions is combined on the map
side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cellfeed.functions.keys import content_key
from cellfeed.schemas import CELL_IDENTITY


def newest(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with the value and version of its greatest (version, value)."""
    win = F.max(F.struct("version", "value")).alias("w")
    return cells.groupBy(*keys).agg(win).select(
        *keys, F.col("w.value").alias("value"), F.col("w.version").alias("version")
    )


def visible_cells(cells: DataFrame) -> DataFrame:
    """The visible table: one row per cell identity, newest version wins."""
    return newest(cells, CELL_IDENTITY).select(*CELL_IDENTITY, "value", "version")


def live_cells(cells: DataFrame) -> DataFrame:
    """The visible table without deleted cells, whose newest version has no value."""
    return visible_cells(cells).where(F.col("value").isNotNull())


def cells_as_of(cells: DataFrame, version: int) -> DataFrame:
    """The live cells as they were at ``version``: later writes do not count.  The limit reaches the Parquet scan."""
    return live_cells(cells.where(F.col("version") <= version))


def kept_versions(cells: DataFrame, keep: int, since: int) -> DataFrame:
    """The ``keep`` newest versions of every cell, of which all but the newest are not older than ``since``.

    Copies count once, and of several values of one version only the greatest
    is kept, since no read ever shows the others.  Each task passes on at most ``keep``
    versions of a cell, so one with very many versions does not fill a task.
    """
    versions = cells.groupBy(*CELL_IDENTITY, "version").agg(F.max("value").alias("value"))
    newest_first = Window.partitionBy(*CELL_IDENTITY).orderBy(F.desc("version"))
    ranked = versions.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= keep)
    return ranked.where((F.col("_rank") == 1) | (F.col("version") >= since)).select(*CELL_IDENTITY, "value", "version")


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Newest value of one column (exact family and qualifier) per row key.

    The column filter reaches the Parquet scan; rows without the column are
    absent.  Result: row_key, value, version, hash-partitioned by row_key.
    """
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return newest(col.select("row_key", "value", "version"), ["row_key"])


def version_history(cells: DataFrame) -> DataFrame:
    """Per identity: stored rows, distinct versions, oldest and newest, and a tie flag.

    ``newest_tied`` is true when two or more distinct values share the
    greatest version.  Three hash aggregates, each shrinking the data.
    """
    per_value = cells.groupBy(*CELL_IDENTITY, "version", "value").agg(F.count("*").alias("n"))
    per_version = per_value.groupBy(*CELL_IDENTITY, "version").agg(
        F.sum("n").alias("n"), F.count("*").alias("values")
    )
    return per_version.groupBy(*CELL_IDENTITY).agg(
        F.sum("n").cast("bigint").alias("stored"),
        F.count("*").cast("bigint").alias("versions"),
        F.min("version").alias("oldest_version"),
        F.max("version").alias("newest_version"),
        (F.max_by("values", "version") >= 2).alias("newest_tied"),
    )


def late_writes(store: DataFrame, writes: DataFrame) -> DataFrame:
    """Writes whose (version, value) is smaller than the stored newest cell.

    Only identities already stored qualify; other writes of the batch play no
    part.  A redelivered write (same write_id) is reported once.
    """
    batch = writes.select("write_id", *CELL_IDENTITY, "value", "version").distinct()
    # Only the stored cells that the batch touches need their newest version.
    touched = store.join(batch.select(*CELL_IDENTITY).distinct(), CELL_IDENTITY, "left_semi")
    stored = visible_cells(touched).select(
        *CELL_IDENTITY,
        F.col("value").alias("stored_value"),
        F.col("version").alias("stored_version"),
    )
    joined = batch.join(stored, CELL_IDENTITY, "inner")
    loses = F.struct("version", "value") < F.struct("stored_version", "stored_value")
    return joined.where(loses).select(
        "write_id",
        *CELL_IDENTITY,
        "version",
        "stored_version",
        (F.col("stored_version") - F.col("version")).alias("lag_ms"),
    )


def column_census(cells: DataFrame) -> DataFrame:
    """Per (family, qualifier): distinct row keys, distinct cells and stored rows."""
    per_cell = cells.groupBy("family", "qualifier", "row_key", "version", "value").agg(
        F.count("*").alias("n")
    )
    per_row = per_cell.groupBy("family", "qualifier", "row_key").agg(
        F.count("*").alias("cells"), F.sum("n").alias("stored")
    )
    return per_row.groupBy("family", "qualifier").agg(
        F.count("*").cast("bigint").alias("row_keys"),
        F.sum("cells").cast("bigint").alias("cells"),
        F.sum("stored").cast("bigint").alias("stored"),
    )


def keyed_lines(lines: DataFrame, line: str = "line", carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct line values with their content keys (row_key, value), for each value of the columns ``carry``.

    Identical lines collapse into one row; the de-duplication is a hash
    aggregate, combined on the map side, so a line repeated in a third of all
    rows costs one row per task before the shuffle.
    """
    distinct = lines.select(F.col(line).alias("value"), *carry).distinct()
    return distinct.select(content_key("value").alias("row_key"), "value", *carry)


