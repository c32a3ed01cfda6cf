"""Removing lines that many documents share.

Two Bloom filters of fixed size hold the bits of line keys seen once and of
those seen twice.  Each task fills a pair of its own, and the pairs are merged
part by part.  Only lines whose bits were all seen twice can be shared, so
only their digests are shuffled, to count their documents exactly.  Fuller
filters let more lines through to the exact count and never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from cellfeed.llm.batches import strings
from cellfeed.workspace import stored

# Bits of a filter (16 MB), and how many of them are merged together.
BITS, PART = 1 << 27, 1 << 19
# Bits that a key sets.
HASHES = 3


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """A digest for each line: without ASCII white space at its ends and with A-Z as a-z; None for a shorter key."""
    lines = text.encode("utf-8", "replace").lower().split(b"\n")
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else None
        for key in map(bytes.strip, lines)
    ]


def places(keys: list[bytes], bits: int) -> np.ndarray:
    """(keys, HASHES): the bits of each key in a filter of ``bits`` bits."""
    return np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4)[:, :HASHES] % bits


def _set(seen: np.ndarray, which: np.ndarray) -> None:
    np.bitwise_or.at(seen, which >> 3, np.left_shift(1, which & 7).astype(np.uint8))


def holds(seen: np.ndarray, which: np.ndarray) -> np.ndarray:
    return (seen[which >> 3] >> (which & 7).astype(np.uint8) & 1).astype(bool)


def seen_twice(docs: DataFrame, min_chars: int, bits: int = BITS) -> np.ndarray:
    """The filter of line keys in two or more rows of ``docs``: bits / 8 bytes, whatever the size of ``docs``."""
    schema, size = "part int, once binary, twice binary", min(bits, PART) // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, bits // 8), np.uint8)
        for batch in batches:
            keys = [k for t in strings(batch.column("text")) for k in {*line_keys(t, min_chars)} - {None}]
            if keys:
                found, n = np.unique(places(keys, bits), return_counts=True)
                _set(twice, found[(n > 1) | holds(once, found)])
                _set(once, found)
        yield from rows(dict(enumerate(zip(once.reshape(-1, size), twice.reshape(-1, size)))))

    def rows(parts: dict) -> Iterator[pa.RecordBatch]:
        for k, (once, twice) in parts.items():
            if once.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([once.tobytes()]), pa.array([twice.tobytes()])], ["part", "once", "twice"]
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                more = [np.frombuffer(row[k], np.uint8) for k in ("once", "twice")]
                once, twice = parts.get(row["part"], np.zeros((2, size), np.uint8))
                parts[row["part"]] = once | more[0], twice | more[1] | once & more[0]
        yield from rows(parts)

    merged = docs.select("text").mapInArrow(fill, schema).repartition("part").mapInArrow(merge, schema)
    seen = np.zeros((bits // 8 // size, size), np.uint8)
    for row in merged.select("part", "twice").toLocalIterator():
        seen[row.part] = np.frombuffer(row.twice, np.uint8)
    return seen.reshape(-1)


def shared_lines(docs: DataFrame, min_documents: int, min_chars: int, bits: int = BITS) -> DataFrame:
    """doc_id, digest, key, n, first: the keys of lines in at least ``min_documents`` rows, for each row that has them.

    digest is that of the row's text, n the number of rows, and first the
    line's number if the row is the first with that key, else null.
    """
    twice = seen_twice(docs, min_chars, bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, keys = [], [], []
            for row, text in enumerate(strings(batch.column("text"))):
                own: dict[bytes, int] = {}
                for line, key in enumerate(line_keys(text, min_chars)):
                    if key:
                        own.setdefault(key, line)
                rows += [row] * len(own)
                lines += own.values()
                keys += own
            if keys:
                found = np.flatnonzero(holds(twice, places(keys, bits)).all(axis=1))
                of = pa.array(np.array(rows)[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("digest").take(of), pa.array([keys[k] for k in found], pa.binary()),
                     pa.array(np.array(lines)[found], pa.int64())],
                    ["doc_id", "digest", "key", "line"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.md5("text").alias("digest"), "text")
    found = stored(rows.mapInArrow(suspects, f"doc_id {kind}, digest string, key binary, line long"), "suspected-lines")
    place = F.struct("doc_id", "digest", "line")
    common = found.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("least")).where(F.col("n") >= min_documents)
    # The few common keys are exchanged by a key of their own, so Spark can split the rows of a very common line.
    common = common.select(F.hex("key").alias("of"), "n", "least")
    return found.join(common, F.hex("key") == F.col("of")).select("doc_id", "digest", "key", "n", F.when(place == F.col("least"), F.col("line")).alias("first"))


KEPT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


def without_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
                         bits: int = BITS) -> DataFrame:
    """doc_id, text without shared lines, n_lines (before) and n_dropped for each row of ``docs`` (doc_id, text).

    A line is shared if its key is in at least ``min_documents`` (2 or more)
    rows.  Its key is the line without ASCII white space at its ends and with
    A-Z as a-z; keys of fewer than ``min_chars`` code points stay.  With
    ``keep_first``, the first line with a key stays: that of the smallest
    doc_id, in each of the rows that repeat it whole.  A null text is one
    empty line.  Other columns are ignored.  ``bits`` (a power of two from 8
    on) is the size of the filters: about eight for each line of ``docs``
    keep the shuffle small.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows that repeat whole have the same lines to lose.
    lost = shared_lines(docs, min_documents, min_chars, bits).groupBy("doc_id", "digest").agg(F.collect_set(F.struct("key", "first")).alias("lost"))
    lost = lost.select(F.col("doc_id").alias("of"), F.col("digest").alias("of_text"), "lost")

    @F.arrow_udf(KEPT)
    def kept(text: pa.Array, lost: pa.Array) -> pa.Array:
        out = []
        for t, gone in zip(strings(text), lost.to_pylist()):
            lines = t.split("\n")
            first = {x["key"]: x["first"] if keep_first else None for x in gone or ()}
            stay = lines
            if first:
                stay = [x for k, (x, key) in enumerate(zip(lines, line_keys(t, min_chars))) if key not in first or first[key] == k]
            out.append({"text": "\n".join(stay), "n_lines": len(lines), "n_dropped": len(lines) - len(stay)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    own = F.col("doc_id").eqNullSafe(F.col("of")) & (F.md5("text") == F.col("of_text"))
    return docs.join(lost, own, "left").select("doc_id", kept("text", "lost").alias("k")).select("doc_id", "k.*")
