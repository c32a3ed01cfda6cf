"""The streaming jobs run over a data folder until all present input is processed.

Each function streams one table of ``data_dir`` (its Parquet files are the
arriving input), lets the stream catch up, and returns the table the stream
keeps.  Stopping and restarting with the same checkpoint continues where the
last run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellfeed.queries.inputs import DROP_FOLDER, path
from cellfeed.streaming import jobs
from cellfeed.workspace import new_folder

_CELLS = ["row_key", "family", "qualifier", "value"]


def stream_import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, counters, ck = (new_folder(spark, n) for n in ("raw", "line-counters", "stream"))
    jobs.import_lines_stream(jobs.table_stream(spark, data_dir, "feed_lines"), raw, counters, ck)
    return jobs.visible(spark, raw).select(*_CELLS)


def stream_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, ck = new_folder(spark, "raw"), new_folder(spark, "stream")
    files = jobs.table_stream(spark, data_dir, "feed_files")
    jobs.import_files_stream(files, DROP_FOLDER, raw, ck)
    return jobs.visible(spark, raw).select(*_CELLS)


def stream_count_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, ck = new_folder(spark, "author-counts"), new_folder(spark, "stream")
    jobs.count_authors_stream(jobs.table_stream(spark, data_dir, "feed_lines"), counts, ck)
    return jobs.streamed_counts(spark, counts)


def stream_upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    layer, ck = new_folder(spark, "store-writes"), new_folder(spark, "stream")
    jobs.upsert_stream(jobs.table_stream(spark, data_dir, "cell_writes"), layer, ck)
    return jobs.visible(spark, path(data_dir, "cell_store"), layer)


def _flatten_writes(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    flat, held, refused, ck = (new_folder(spark, n) for n in ("flat", "flat-writes", "flat-rejects", "stream"))
    jobs.flatten_writes_stream(jobs.table_stream(spark, data_dir, "cell_writes"), flat, held, refused, ck)
    return flat, held, refused


def stream_flatten_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    flat, held, _ = _flatten_writes(spark, data_dir)
    return jobs.settled_cells(spark, flat, held).select(*_CELLS)


def stream_route_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    info, link, held, refused, ck = (new_folder(spark, n) for n in ("info", "link", "route-writes", "route-rejects", "stream"))
    jobs.route_writes_stream(jobs.table_stream(spark, data_dir, "cell_writes"), info, link, held, refused, ck)
    parts = [
        jobs.settled_cells(spark, where, held).select(F.lit(target).alias("target"), *_CELLS)
        for target, where in (("info", info), ("link", link))
    ]
    return parts[0].unionByName(parts[1])


def stream_count_by_author_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the stored records, kept right while the incoming writes replace them."""
    deltas, ck = new_folder(spark, "author-deltas"), new_folder(spark, "stream")
    cells = jobs.cell_stream(*(jobs.table_stream(spark, data_dir, name) for name in ("cell_store", "cell_writes")))
    jobs.author_deltas_stream(cells, deltas, ck)
    return jobs.author_counts(spark, deltas)


def flatten_writes_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The writes that the streaming flatten refuses, with the reason; a redelivered write counts once."""
    return jobs.refused(spark, _flatten_writes(spark, data_dir)[2])
