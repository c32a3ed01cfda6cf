"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within the radius are found exactly.  Cut 64 bits into radius + 2
blocks: two fingerprints within the radius agree in at least two of them.  So
each pair of blocks deals the distinct fingerprints into groups that agree
there, and every group is compared whole: in tiles, by numpy exclusive-or and
bit counts, skipping tile pairs whose population counts lie further apart than
the radius.  A crowded group is split into cells that tasks share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cellfeed.llm.batches import strings
from cellfeed.llm.components import connected_components
from cellfeed.workspace import stored

SEED = 42
TILE = 1024
# Fingerprints on either side of a cell: what one comparison holds in memory.
CELL = 32_768


def fingerprint(text: str, size: int = 3) -> int:
    """The text's 64-bit SimHash over shingles of ``size`` words, as a signed integer.

    A-Z count as a-z.  A bit is set if more than half of the shingles' XXH64
    hashes have it; repeated shingles count each time.  A text of fewer words
    is one shingle, and a text without words gets 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n).astype(">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, n, TILE):
        bits = np.unpackbits(hashes[k : k + TILE].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprint(size: int) -> Column:
    @F.arrow_udf("long")
    def made(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, size) for t in strings(text)], pa.int64())

    return made(F.col("text"))


def _close(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b``, both in order of population count, of fingerprints within the radius."""
    ones_a, ones_b = np.bitwise_count(a).astype(int), np.bitwise_count(b).astype(int)
    for i in range(0, len(a), TILE):
        for j in range(i if same else 0, len(b), TILE):
            if ones_b[j] - ones_a[min(i + TILE, len(a)) - 1] > radius:
                break
            if ones_a[i] - ones_b[min(j + TILE, len(b)) - 1] > radius:
                continue
            near = np.bitwise_count(a[i : i + TILE, None] ^ b[None, j : j + TILE]) <= radius
            x, y = np.nonzero(near)
            yield x + i, y + j


def tie(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a cell that are connected there, at most one for each.

    With ``right`` empty, ``left`` is compared with itself; else only across.
    """
    left = left[np.argsort(np.bitwise_count(left), kind="stable")]
    right = right[np.argsort(np.bitwise_count(right), kind="stable")]
    both = np.concatenate([left, right])
    root = np.arange(len(both))
    for x, y in _close(left, right if len(right) else left, radius, not len(right)):
        y = y + len(left) if len(right) else y
        while True:
            a, b = root[x], root[y]
            if (a == b).all():
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    tied = root != np.arange(len(both))
    return both[tied], both[root[tied]]


def close_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """a, b: links that connect all distinct values of ``fingerprint`` within ``radius`` bits of each other."""
    cuts = [round(k * 64 / (radius + 2)) for k in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(k).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
                            for k, m in enumerate(masks)))).alias("g"),
    ).select("fingerprint", "g.way", "g.part")
    crowds = dealt.groupBy("way", "part").agg(F.count("*").alias("n")).where("n > 1")
    crowds = crowds.select("way", "part", F.ceil(F.col("n") / CELL).cast("int").alias("shares"))
    # A group of several shares is compared share by share: each row goes to the cells of its own share.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("shares")).cast("int")
    cells = (
        dealt.join(crowds, ["way", "part"])
        .select("way", "part", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("other"))
        .groupBy("way", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(
            F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("fingerprint"))).alias("left"),
            F.collect_list(F.when(F.col("own") > F.col("other"), F.col("fingerprint"))).alias("right"),
        )
        .where((F.size("left") > 0) & ((F.col("i") == F.col("j")) | (F.size("right") > 0)))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                tie(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64), radius)
                for x, y in zip(batch.column("left"), batch.column("right"))
            ]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.select("left", "right").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for each row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links reach, the document's own
    included (null if all of them are null).  A null text has no words, and all
    texts without words share fingerprint 0.  Copies are compared once, by
    their fingerprint.
    """
    marked = stored(docs.select("doc_id", with_fingerprint(size).alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(prints.select("fingerprint"), radius))
    prints = prints.join(roots, F.col("fingerprint") == F.col("node"), "left")
    prints = stored(prints.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "fingerprints")
    least = prints.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = prints.join(least, "root").select("fingerprint", "component_id")
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(groups, "fingerprint").select("doc_id", text.alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` but for those whose component holds one with a smaller doc_id and text digest.

    A doc_id that repeats, or is null, does not tie different texts together.
    Rows that repeat both doc_id and text stay or go together.
    """
    key = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), size, radius)
    gone = groups.where("doc_id > component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, key == F.col("gone"), "left_anti").select(*docs.columns)
