"""Single sorted text file output, as a counting job delivers its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_sorted_text(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as exactly one text file, in the frame's order.

    ``lines`` must already be ordered (see :func:`cellfeed.operators.numbering.number_rows`);
    coalescing to one partition keeps the order of the sorted partitions.  The
    write fails when ``path`` exists.
    """
    lines.select(F.col("line").alias("value")).coalesce(1).write.mode("errorifexists").text(path)
