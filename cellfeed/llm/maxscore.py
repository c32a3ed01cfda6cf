"""Exact top-k search by MaxScore.

A vector is a document whose terms are its components.  In each shard a term's
bound is the most that it can add to a query's score.  Terms so weak that all
of them together cannot reach the score to beat are non-essential: a vector
that only they favour needs no look.  The essential terms are traversed for the
whole shard, and the others are probed for the vectors still in the race.  The
shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

# Components of vectors and of queries that meet in one group: what a task holds in memory at a time.
VECTORS, QUERIES = 1 << 22, 1 << 20
# Vectors in a shard, small enough for a processor's cache.
SHARD = 8_192


class Shard:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(vectors[order].T)
        self.most, self.least = self.terms.max(axis=1), self.terms.min(axis=1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the k best vectors but ``own``; of equal scores, the smaller id."""
        bound = np.maximum(np.maximum(query * self.most, query * self.least), 0)
        order = np.argsort(bound, kind="stable")
        # The score to beat: the k-th best of the vectors that the strongest term favours most.
        lead = self.terms[order[-1]] * np.sign(query[order[-1]])
        some = np.argpartition(-lead, min(8 * k, len(lead) - 1))[: 8 * k + 1]
        some = some[self.ids[some] != own]
        beat = np.sort(query @ self.terms[:, some])[-k] if len(some) >= k else -np.inf
        sums = np.cumsum(bound[order])
        weak = int(np.searchsorted(sums, beat))
        rest = sums[weak - 1] if weak else 0
        score = query[order[weak:]] @ self.terms[order[weak:]]
        live = np.flatnonzero((score + rest >= beat) & (self.ids != own))
        score = score[live]
        for term in order[:weak][::-1]:
            rest = rest - bound[term]
            score = score + query[term] * self.terms[term, live]
            fit = score + rest >= beat
            live, score = live[fit], score[fit]
        top = np.argsort(-score, kind="stable")[:k]
        return self.ids[live[top]], score[top]


def _matrix(rows: pa.ListScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """ids and vectors of a list of (id, terms); short vectors are filled up with zeros."""
    ids, terms = rows.values.field("id").to_numpy(), rows.values.field("terms")
    sizes = terms.value_lengths().to_numpy()
    out = np.zeros((len(ids), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = terms.flatten().to_numpy()
    return ids, out


def exact(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Floats if they hold every score exactly, which is faster, else integers."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1)
    return np.float64 if most < 2**52 else np.int64


def merge(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query; of equal scores, the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = order[rank < k]
    return query[rank < k], vec[best], score[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k best inner products of each query with the vectors.

    Both frames have id and terms (array of long).  Rows with a query's own id
    are no candidates for it.  Rows with null id or terms, or with a null
    component, take no part; a missing component is 0.  Rows that repeat count
    once.  Scores must fit a long.
    """
    clean = lambda df: df.select(F.col("id").cast("long").alias("id"), F.col("terms").cast("array<long>").alias("terms")).where(
        "id is not null and terms is not null and not exists(terms, x -> x is null)"
    ).distinct()
    vectors, queries = clean(vectors), clean(queries)
    n, width = vectors.agg(F.count("*"), F.max(F.size("terms"))).first()
    asked, wide = queries.agg(F.count("*"), F.max(F.size("terms"))).first()
    width = max(width or 1, wide or 1, 1)
    # Large parts keep down how often vectors and queries travel; few vectors are still shared out to all tasks.
    tasks = min(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // SHARD))
    parts, blocks = max(-(-n * width // VECTORS), tasks, 1), -(-asked * width // QUERIES) or 1
    deal = lambda df, n: df.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias("part")).agg(F.collect_list(F.struct("id", "terms")).alias("rows"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = deal(vectors, parts).select("part", every(blocks).alias("block"), F.col("rows").alias("held"))
    blocked = deal(queries, blocks).select(every(parts).alias("part"), F.col("part").alias("block"), F.col("rows").alias("asked"))
    # Each part meets each block of queries in a group of its own, which tasks share out evenly.
    pairs = index.withColumn("part", F.col("part").cast("int")).join(blocked.withColumn("block", F.col("block").cast("int")), ["part", "block"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, asked in zip(batch.column("held"), batch.column("asked")):
                (ids, found), (query_ids, wanted) = _matrix(rows, width), _matrix(asked, width)
                kind, tops = exact(wanted, found), []
                wanted = wanted.astype(kind)
                for at in range(0, len(ids), SHARD):
                    shard = Shard(ids[at : at + SHARD], found[at : at + SHARD].astype(kind))
                    tops += [(np.full(len(t[0]), q), *t) for q, t in ((q, shard.search(q, v, k)) for q, v in zip(query_ids, wanted))]
                query, vec, score = merge(*(np.concatenate(x).astype(np.int64) for x in zip(*tops)), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, vec, score)], ["query_id", "vec_id", "score"])

    found = pairs.select("held", "asked").mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
