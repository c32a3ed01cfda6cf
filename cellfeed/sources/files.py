"""Reading raw feed files into numbered, decoded lines.

A file table has one row per file with ``file_path`` and ``content`` (the
file's bytes).  It comes either from a stored table of files or from a folder
read with Spark's ``binaryFile`` source; both go through :func:`file_lines`.
Decompression of ``.gz`` content is the only step that runs in Python; splitting, decoding and validation stay in the JVM.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cellfeed.functions.text import decode_line, hidden_path, is_valid_line, split_lines
from cellfeed.workspace import full_path

# Bytes given to the decompressor at a time; what lies behind the end of a member is copied once for each member.
PIECE = 16_384


def gunzip(data: bytes) -> bytes:
    """The content of gzip data of one or more members; what follows the last member is ignored.

    Damaged or incomplete data fail: a file must not shrink or vanish unnoticed.
    """
    out, at = [], 0
    while data[at : at + 2] == b"\x1f\x8b" or not out:
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            piece = data[at : at + PIECE]
            if not piece:
                raise ValueError("a gzip file ends before its content does")
            out.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
    return b"".join(out)


@F.arrow_udf(T.BinaryType())
def gunzipped(content: pa.Array) -> pa.Array:
    return pa.array([None if c is None else gunzip(c) if c else b"" for c in content.to_pylist()], pa.binary())


def with_file_status(files: DataFrame, root: str) -> DataFrame:
    """Add ``read``, ``compressed`` and ``data`` (decompressed bytes, null when skipped)."""
    path = F.col("file_path")
    compressed = path.endswith(".gz")
    read = ~hidden_path(path, root)
    return files.withColumn("read", read).withColumn("compressed", compressed).withColumn(
        "data",
        # Only compressed content goes through Python.
        F.when(F.col("read") & ~compressed, F.col("content")).otherwise(
            gunzipped(F.when(F.col("read") & compressed, F.col("content")))
        ),
    )


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """One row per line of every readable file.

    Columns: file_path, line_no (from 1 within the file), line (decoded text),
    valid (the line's bytes were valid UTF-8).  Hidden files are skipped.
    """
    status = with_file_status(files.select("file_path", "content"), root).where("read")
    exploded = status.select(
        "file_path", F.posexplode(split_lines(F.col("data"))).alias("pos", "raw")
    )
    return exploded.select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        decode_line(F.col("raw")).alias("line"),
        is_valid_line(F.col("raw")).alias("valid"),
    )


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """file_path, line_no, line for every line the line reader yields."""
    return file_lines(files, root).select("file_path", "line_no", "line")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """``line`` for every line of the text files below ``path``.

    Spark splits large files, decompresses by file ending and fails on damaged
    compressed files.  Names that start with '_' or '.' below ``path`` (below
    its first wildcard, if it has one) are skipped.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    root = full_path(spark, re.split(r"/[^/]*[*?{\[]", path, maxsplit=1)[0] or "/")
    return text.where(~hidden_path(F.col("_metadata.file_path"), root)).select(F.make_valid_utf8("value").alias("line"))
