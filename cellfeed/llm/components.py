"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellfeed.workspace import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, itself included, to the least of all of them.

    The least neighbour is combined before the shuffle and joined back, so a
    node with very many neighbours does not gather them in one task.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select(F.col("a").alias("node"), F.least("m", "a").alias("m"))
    near = edges.join(least, F.col("a") == F.col("node"))
    if large:
        near = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        near = near.select("b", "m").unionByName(least.select(F.col("node").alias("b"), "m"))
        near = near.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
    return near.where("a > b").distinct()


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """node, root for every node of ``links`` (columns a, b of one integer type); root is its component's least node.

    Alternates large-star and small-star contraction until the links no
    longer change, which takes about as many passes as the logarithm of the
    longest path.  Nulls and self-links are ignored; a node without links gets
    no row.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, label), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            break
        edges, before = stored(_stars(_stars(edges, True), False), label), found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
