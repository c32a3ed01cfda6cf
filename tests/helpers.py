from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["feed_lines", "feed_files", "cell_store", "cell_writes", "job_runs", "range_plans"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        if v.is_integer():
            return int(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows(df, cols=None) -> list[tuple]:
    """Sorted rows of a Spark or pandas frame, comparable across engines."""
    pdf = df if isinstance(df, pd.DataFrame) else df.toPandas()
    if cols:
        pdf = pdf[cols]
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    out = [tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=repr)
