"""Cell tables at rest: append-only Parquet read with newest-version-wins.

A cell table is one or more Parquet locations holding rows of
:data:`~cellfeed.schemas.CELL_SCHEMA`.  Writes only ever append, which is safe
even on a path that the same plan reads; the visible table keeps, for every
cell identity, the value of its greatest (version, value).  A read-only
snapshot plus a writable location form one table, so a stored table can take
new writes without being copied.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellfeed.schemas import CELL_SCHEMA
from cellfeed.workspace import path_exists


def read_cells(spark: SparkSession, *paths: str) -> DataFrame:
    """All stored cell versions of the locations, which must exist, with the fixed schema.

    The explicit schema keeps families such as '007' as text.
    """
    return spark.read.schema(CELL_SCHEMA).parquet(*paths)


def read_output(spark: SparkSession, *paths: str) -> DataFrame:
    """As :func:`read_cells`, for a job's own tables: one that got no cells yet reads as empty."""
    present = [p for p in paths if path_exists(spark, p)]
    return read_cells(spark, *present) if present else spark.createDataFrame([], CELL_SCHEMA)


def now_version() -> int:
    """Write version for a job run: epoch milliseconds of the driver clock."""
    return int(time.time() * 1000)


def append_cells(cells: DataFrame, path: str, version: int | None = None, by: Sequence[str] = ()) -> None:
    """Keyed upsert: append cells (adding ``version`` when they have none).

    Cells with an existing identity are superseded on read when their version
    is greater; other cells of the row stay; nothing is deleted.  A failed
    write fails the job.  The files are partitioned by the columns ``by``.
    """
    if "version" not in cells.columns:
        cells = cells.withColumn("version", F.lit(version if version is not None else now_version()).cast("bigint"))
    cells.select(*CELL_SCHEMA.fieldNames(), *by).write.mode("append").partitionBy(*by).parquet(path)


def bucketed_cells(spark: SparkSession, path: str, buckets: int) -> str:
    """The name of the cell table at ``path``, whose files hold ``buckets`` buckets of row keys.

    Spark knows the buckets by this name only, which each session gives the
    files when it first needs them.  Scans and merges by row key read such a
    table without a shuffle.
    """
    name = f"cells_{hashlib.md5(path.encode()).hexdigest()}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CELL_SCHEMA)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"create table {name} ({columns}) using parquet clustered by (row_key) sorted by (row_key) "
            f"into {buckets} buckets location '{location}'"
        )
    return name


def append_bucketed(cells: DataFrame, path: str, buckets: int) -> None:
    """Append cells with their versions to a bucketed table, created if absent; each bucket takes one file."""
    name = bucketed_cells(cells.sparkSession, path, buckets)
    cells.select(*CELL_SCHEMA.fieldNames()).repartition(buckets, "row_key").write.insertInto(name)


def read_bucketed(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """All cell versions of a bucketed table."""
    return spark.table(bucketed_cells(spark, path, buckets))


def write_new(df: DataFrame, path: str) -> None:
    """Write a table to a path that must not exist yet (never over a path being read)."""
    df.write.mode("errorifexists").parquet(path)
