"""Bounded samples of training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def smallest_hashes(rows: DataFrame, most: int, *ties: str | Column) -> DataFrame:
    """Up to ``most`` rows, those with the smallest hashes of doc_id.

    Rows are counted first, so that tasks hand on only the hashes below a bound
    that about twice as many rows meet, however many there are.
    """
    key, n = F.xxhash64("doc_id"), rows.count()
    if n > 2 * most:
        rows = rows.where(key < F.lit(-(2**63) + 2**64 * 2 * most // n))
    return rows.orderBy(key, "doc_id", *ties).limit(most)
