"""Token-id files: blocks of ids shuffled into bit or byte planes, each compressed with zstandard.

Ids of one tokenizer share their high bits, so planes of equal bits compress
far better than the ids do.  A stretch of ids is stored as

* a head: the magic ``IDPL``, the bits of a plane element (1 or 8), the ids in a
  block and the number of ids, as little-endian unsigned integers of 4, 4 and 8 bytes;
* the chunk index: for each block the compressed size of each of its planes (4 bytes each);
* the compressed planes.

The index lets a reader take any range of ids without touching other blocks.
A file table has one row for each stretch of whole documents, in document order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellfeed.llm.tokenizing import encoder

HEAD = struct.Struct("<4sIIQ")
MAGIC = b"IDPL"
BLOCK = 65_536
# Ids in a stretch before the next document starts a new one.
STRETCH = 1_000_000


def to_planes(ids: np.ndarray, bits: int) -> np.ndarray:
    """A block's planes, one a row: 4 of bytes, or 32 of packed bits."""
    cells = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return np.ascontiguousarray(cells.T)
    return np.packbits(np.unpackbits(cells, axis=1, bitorder="little").T, axis=1, bitorder="little")


def from_planes(planes: np.ndarray, bits: int, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    if bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1, count=n, bitorder="little").T, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack(ids: np.ndarray, bits: int = 8, block: int = BLOCK, level: int = 1) -> bytes:
    """A stretch of unsigned 32-bit ids in the file format."""
    press = zstandard.ZstdCompressor(level=level).compress
    planes = [press(p.tobytes()) for k in range(0, len(ids), block) for p in to_planes(ids[k : k + block], bits)]
    index = np.fromiter(map(len, planes), "<u4", len(planes))
    return b"".join([HEAD.pack(MAGIC, bits, block, len(ids)), index.tobytes(), *planes])


def unpack(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``end`` of a stretch; only their blocks are decompressed."""
    magic, bits, block, n = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a stretch of token ids")
    end = n if end is None else min(end, n)
    if start >= end:
        return np.zeros(0, "<u4")
    each, blocks = 32 // bits, -(-n // block)
    sizes = np.frombuffer(data, "<u4", blocks * each, HEAD.size).astype(np.int64)
    at = HEAD.size + 4 * len(sizes) + np.concatenate([[0], np.cumsum(sizes)])
    expand, view, out = zstandard.ZstdDecompressor().decompress, memoryview(data), []
    for k in range(start // block, -(-end // block)):
        planes = [np.frombuffer(expand(view[at[i] : at[i + 1]]), np.uint8) for i in range(k * each, (k + 1) * each)]
        out.append(from_planes(np.stack(planes), bits, min(block, n - k * block)))
    first = start // block * block
    return np.concatenate(out)[start - first : end - first]


def write_ids(docs: DataFrame, definition: str, path: str, end_id: int, bits: int = 8) -> None:
    """Encode every text, put ``end_id`` after it, and write the ids to ``path`` in ascending doc_id order.

    ``definition`` is a tokenizer's JSON.  A null text is "".  Rows with equal
    doc_id follow each other by their texts; a null doc_id comes first.  Rows
    of the table: part and stretch (their order), first_id (ids before it in
    the part), doc_ids and sizes of its documents, data.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(definition).encode, TaskContext.get().partitionId()
        stretch, first, held = 0, 0, []

        def row() -> pa.RecordBatch:
            ids, doc_ids, sizes = zip(*held)
            sizes, data = np.concatenate(sizes), pack(np.concatenate(ids), bits)
            values = (part, stretch, first, pa.concat_arrays(doc_ids).to_pylist(), sizes, data)
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(values, FILES)], schema=FILES)

        for batch in batches:
            doc_ids, done = batch.column("doc_id"), 0
            for ids, sizes in encode(batch.column("text")):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                held.append((ids, doc_ids[done : done + len(sizes)], sizes + 1))
                done += len(sizes)
                if sum(len(x[0]) for x in held) >= STRETCH:
                    yield row()
                    stretch, first, held = stretch + 1, first + sum(len(x[0]) for x in held), []
        if held:
            yield row()

    schema = "part long, stretch long, first_id long, doc_ids array<long>, sizes array<long>, data binary"
    ordered.mapInArrow(write, schema).write.parquet(path)


FILES = pa.schema(
    [
        ("part", pa.int64()), ("stretch", pa.int64()), ("first_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary()),
    ]
)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each document in the files.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    # One row for each writing task: what the tasks before it wrote.
    parts = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, doc_ids, sizes, data in zip(*(batch.column(k) for k in ("part", "first_id", "doc_ids", "sizes", "data"))):
                ids, ends = memoryview(unpack(data.as_py())), np.cumsum(sizes.values.to_numpy())
                starts = ends - sizes.values.to_numpy()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(np.full(len(sums), part.as_py())), pa.array(starts + first.as_py()),
                     sizes.values, pa.array(sums, pa.int64())],
                    ["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    docs = files.select("part", "first_id", "doc_ids", "sizes", "data").mapInArrow(
        read, "doc_id long, part long, start long, n_tokens long, ids_crc32 long"
    )
    return docs.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_texts(spark: SparkSession, path: str, definition: str) -> DataFrame:
    """doc_id and text of each document in the files, decoded from its ids alone, but for its end id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(definition).tokenizer.decode_batch
        for batch in batches:
            for doc_ids, sizes, data in zip(*(batch.column(k) for k in ("doc_ids", "sizes", "data"))):
                ids, ends = unpack(data.as_py()), np.cumsum(sizes.values.to_numpy())
                texts = decode([x[:-1].tolist() for x in np.split(ids, ends[:-1])], skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(texts, pa.string())], ["doc_id", "text"])

    return spark.read.parquet(path).select("doc_ids", "sizes", "data").mapInArrow(read, "doc_id long, text string")


def restore_texts(docs: DataFrame, definition: str, path: str, end_id: int) -> DataFrame:
    """doc_id, text and same for each row of ``docs``, whose doc_id is unique: the text that its stored ids give.

    The ids are written to ``path`` first.  A null text has no ids and comes
    back as null.  ``same`` tells whether the text equals the document's own.
    """
    write_ids(docs.where("text is not null"), definition, path, end_id)
    back = read_texts(docs.sparkSession, path, definition).withColumnRenamed("text", "restored")
    return docs.select("doc_id", "text").join(back, "doc_id", "left").select(
        "doc_id", F.col("restored").alias("text"), F.col("text").eqNullSafe(F.col("restored")).alias("same")
    )
