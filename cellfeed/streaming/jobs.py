"""Streaming jobs built on ``foreachBatch`` with idempotent, table-backed sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellfeed.functions.keys import content_key
from cellfeed.operators.cells import visible_cells
from cellfeed.plans.importing import import_lines
from cellfeed.operators.records import rejects
from cellfeed.plans.records import count_by_field, counted_field, flatten_cells, judge, route_info, route_link
from cellfeed.schemas import CELL_IDENTITY, CELL_SCHEMA
from cellfeed.sources.files import file_lines
from cellfeed.sources.tables import append_cells, read_output
from cellfeed.workspace import is_folder, path_exists


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files of the table ``name`` in ``folder``: one file, or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return spark.readStream.schema(schema).parquet(path)
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw files arriving anywhere below ``folder`` as (file_path, content)."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    return reader.load(folder).select(F.col("path").alias("file_path"), "content")


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          once: bool = True, mode: str = "append") -> StreamingQuery:
    """Run ``handler`` on every micro-batch; with ``once`` process what is there and stop."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# Keyed state on each executor's disk, of which a batch saves only its changes to the checkpoint.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in STATE_STORE; the session's own setting comes back after."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a side table's rows for one batch; a replayed batch overwrites its own part."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# ---------------------------------------------------------------- import

def import_lines_stream(lines: DataFrame, table: str, counters: str, checkpoint: str,
                        family: str = "data", qualifier: str = "json", once: bool = True) -> StreamingQuery:
    """Import each batch of lines into the raw cell table; keep a per-batch ``lines`` counter."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_cells(import_lines(batch, family, qualifier), table, version=batch_id)
            _write_batch_part(batch.agg(F.count("*").alias("lines")), counters, batch_id)
        finally:
            batch.unpersist()

    return start(lines, handle, checkpoint, once)


def import_files_stream(files: DataFrame, root: str, table: str, checkpoint: str,
                        family: str = "data", qualifier: str = "json", once: bool = True) -> StreamingQuery:
    """Import the decoded lines of each newly arrived file into the raw cell table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch, root)
        append_cells(import_lines(lines, family, qualifier), table, version=batch_id)

    return start(files, handle, checkpoint, once)


# ---------------------------------------------------------------- counts of distinct lines

def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each row_key of every Arrow batch, so that a very common line is not shuffled whole."""
    for batch in batches:
        first: dict = {}
        for row, key in enumerate(batch.column("row_key").to_pylist()):
            first.setdefault(key, row)
        yield batch.take(pa.array(first.values(), pa.int64()))


def count_authors_stream(lines: DataFrame, counts: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per-author counts of distinct lines.

    The keys of seen lines are keyed state: a batch looks up and stores only
    its own, however many were seen before.  The authors of new lines are
    counted into the batch's own part of ``counts``.
    """
    keyed = lines.select(content_key("line").alias("row_key"), F.col("line").alias("payload"))
    new = keyed.mapInArrow(_first_of_each, keyed.schema).dropDuplicates(["row_key"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch_part(count_by_field(judge(batch)), counts, batch_id)

    with keyed_state(lines.sparkSession):
        return start(new, handle, checkpoint, once)


def streamed_counts(spark: SparkSession, counts: str) -> DataFrame:
    """author, count: what all batches added."""
    if not path_exists(spark, counts):
        return spark.createDataFrame([], "author string, count long")
    return spark.read.schema("author string, count long").parquet(counts).groupBy("author").agg(F.sum("count").alias("count"))


# ---------------------------------------------------------------- writes

def _json_writes(batch: DataFrame, family: str, qualifier: str) -> DataFrame:
    """The batch's writes to one column, each with the digest of its payload as ``write``."""
    ids = [c for c in ("write_id",) if c in batch.columns]
    return batch.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        *ids, "row_key", F.col("value").alias("payload"), "version", F.md5("value").alias("write")
    )


def _ids(writes: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in ("write_id", "version") if c in writes.columns)


def refused(spark: SparkSession, reject_table: str) -> DataFrame:
    """write_id, row_key, version, reason and payload of the refused writes; a redelivered write counts once."""
    schema = "write_id long, row_key string, version long, reason string, payload string"
    found = path_exists(spark, reject_table)
    rows = spark.read.schema(schema).parquet(reject_table) if found else spark.createDataFrame([], schema)
    return rows.dropDuplicates(["write_id"])


WRITTEN_CELLS = T.StructType([*CELL_SCHEMA.fields, T.StructField("write", T.StringType())])
HELD_WRITES = "row_key string, version long, write string, payload string"


def _append_written(cells: DataFrame, table: str) -> None:
    cells.select(*WRITTEN_CELLS.fieldNames()).write.mode("append").parquet(table)


def _hold_writes(judged: DataFrame, held: str) -> None:
    """Keep the payloads of objects, by which :func:`settled_cells` orders writes of one version."""
    judged.where("entries is not null").select("row_key", "version", "write", "payload").write.mode("append").parquet(held)


def settled_cells(spark: SparkSession, table: str, held: str) -> DataFrame:
    """The visible cells of streamed writes: each from the greatest (version, payload) that holds it.

    Writes of one row and version may have come in different batches.  They are
    rare, so only their payloads are read again from ``held``.
    """
    if not path_exists(spark, table):
        return spark.createDataFrame([], CELL_SCHEMA)
    cells, writes = spark.read.schema(WRITTEN_CELLS).parquet(table), spark.read.schema(HELD_WRITES).parquet(held)
    of_one_version = ["row_key", "version"]
    tied = writes.groupBy(*of_one_version).agg(F.min("write").alias("a"), F.max("write").alias("b")).where("a <> b")
    order = Window.partitionBy(*of_one_version).orderBy("payload")
    ranked = writes.join(tied.select(*of_one_version), of_one_version).distinct().withColumn("rank", F.row_number().over(order))
    placed = cells.join(ranked.drop("payload"), [*of_one_version, "write"], "left")
    newest_write = F.max_by("value", F.struct("version", "rank"))
    return placed.groupBy(*CELL_IDENTITY).agg(newest_write.alias("value"), F.max("version").alias("version"))


def upsert_stream(writes: DataFrame, layer: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each batch of cell writes to the store's writable layer."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_cells(batch.select("row_key", "family", "qualifier", "value", "version"), layer)

    return start(writes, handle, checkpoint, once)


def flatten_writes_stream(writes: DataFrame, table: str, held: str, reject_table: str, checkpoint: str,
                          family: str = "data", qualifier: str = "json", once: bool = True) -> StreamingQuery:
    """Flatten each accepted data:json write into cells at the write's version; read them with :func:`settled_cells`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = judge(_json_writes(batch, family, qualifier), field=None).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _hold_writes(judged, held)
            _append_written(flatten_cells(judged, family, carry=("version", "write")), table)
            _write_batch_part(rejects(judged, "flatten_reason", _ids(judged)), reject_table, batch_id)
        finally:
            judged.unpersist()

    return start(writes, handle, checkpoint, once)


def route_writes_stream(writes: DataFrame, info: str, link: str, held: str, reject_table: str, checkpoint: str,
                        family: str = "data", qualifier: str = "json", once: bool = True) -> StreamingQuery:
    """Route each data:json write: info cells, then the link cell, at the write's version.

    Both tables are read with :func:`settled_cells`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = judge(_json_writes(batch, family, qualifier), field=None).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _hold_writes(judged, held)
            _append_written(route_info(judged, family, carry=("version", "write")), info)
            _append_written(route_link(judged, family, carry=("version", "write")), link)
            _write_batch_part(rejects(judged, "route_reason", _ids(judged)), reject_table, batch_id)
        finally:
            judged.unpersist()

    return start(writes, handle, checkpoint, once)


# ---------------------------------------------------------------- counts under replacing writes

WINNER = "version long, value binary, author string"


def _moves(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What one row's writes change: its old author loses a record and its new one gains it."""
    held = state.getOption
    best = held
    for frame in frames:
        for write in frame[["version", "value", "author"]].itertuples(index=False, name=None):
            if best is None or write[:2] > best[:2]:
                best = write
    if best is held:
        return
    state.update(best)
    old, new = held and held[2], best[2]
    if old != new:
        moves = [(author, delta) for author, delta in ((old, -1), (new, 1)) if author is not None]
        yield pd.DataFrame(moves, columns=["author", "delta"])


def author_deltas_stream(writes: DataFrame, deltas: str, checkpoint: str,
                         family: str = "data", qualifier: str = "json", once: bool = True) -> StreamingQuery:
    """Retract and add author counts as writes change rows' winning payloads.

    ``writes`` holds all cell versions, in any order: a table that is stored
    already is streamed with them (see :func:`cell_stream`).  Each row's
    winning payload and its author are keyed state, so a batch touches only the
    rows that it writes.  The changes go to the batch's own part of ``deltas``.
    """
    column = writes.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    records = judge(column.select("row_key", "version", F.col("value").alias("payload")))
    records = records.select("row_key", "version", F.col("payload").cast("binary").alias("value"), counted_field().alias("author"))
    moves = records.groupBy("row_key").applyInPandasWithState(
        _moves, "author string, delta long", WINNER, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch_part(batch.groupBy("author").agg(F.sum("delta").alias("delta")), deltas, batch_id)

    with keyed_state(writes.sparkSession):
        return start(moves, handle, checkpoint, once, mode="update")


def cell_stream(*streams: DataFrame) -> DataFrame:
    """The cells of several streams as one."""
    return reduce(DataFrame.unionByName, (s.select(*CELL_SCHEMA.fieldNames()) for s in streams))


def author_counts(spark: SparkSession, deltas: str) -> DataFrame:
    """author, count: the sum of every batch's changes; authors at zero are absent."""
    if not path_exists(spark, deltas):
        return spark.createDataFrame([], "author string, count long")
    changes = spark.read.schema("author string, delta long").parquet(deltas)
    return changes.groupBy("author").agg(F.sum("delta").alias("count")).where(F.col("count") > 0)


def visible(spark: SparkSession, *paths: str) -> DataFrame:
    return visible_cells(read_output(spark, *paths))
