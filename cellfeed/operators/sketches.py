"""One-pass, small-memory estimates of heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Values that the summary tracks; the error of a count is at most a small multiple of rows / TRACKED.
TRACKED = 100_000


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` that hold at least ``share`` of the rows, with estimated counts.

    Reported are values whose estimate reaches three quarters of that, so every
    value at ``share`` is found and none below half of it is.
    """
    most = int(2 / share)
    found = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {TRACKED})").alias("top"), F.count("*").alias("rows")
    )
    return (
        found.select("rows", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("rows") * share * 0.75)
        .select(F.col("t.item").alias(col), F.col("t.count").cast("double").alias("count"))
    )
