"""Distributed line numbering of a sorted frame, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cellfeed.workspace import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sort_and_number(
    df: DataFrame, order: list[str], out: str = "line_no"
) -> tuple[DataFrame, DataFrame]:
    """Sort ``df`` by ``order``; return the sorted frame and a copy numbered 1, 2, ... in ``out``.

    The sorted frame is range-partitioned and checkpointed to the shared
    checkpoint folder, which fixes each partition's rows and order.  Each
    row's number is the row count of all earlier partitions (a table with one
    row per partition) plus its position within its own partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    numbered = (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )
    return sorted_df, numbered
