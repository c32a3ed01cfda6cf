"""Mixing sources to target weights by temperature, with DataFrame functions only.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
shares, 0 makes all sources equal.  The exponent is bisected until the mixture
has the wanted entropy, or until no source repeats more than allowed.  Each
source's documents are dealt into blocks; a pass over the source takes its
blocks in an order of the pass's own, and the last pass stops at the budget.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from cellfeed.workspace import stored

BLOCKS = 256
# Halvings of the exponent's range in one job, and jobs: the exponent is found to 2^-25.
HALVINGS, PASSES = 5, 5


@dataclass(frozen=True)
class Target:
    """Either the least entropy, as a part of its maximum, or the most often that a source may repeat."""

    entropy: float | None = None
    repeats: float | None = None


def size_of(text: str = "text") -> Column:
    """A native measure of a text's tokens that needs no blanks between words: its UTF-8 bytes and one."""
    return F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long") + 1


def find_exponent(shares: DataFrame, target: Target, budget: float) -> float:
    """The exponent in [0, 1] nearest to 1 with the wanted entropy, or nearest to 0 within the repetition limit.

    ``shares`` has ``share``, each source's part of all tokens; ``budget`` is
    what the mixture holds, as a multiple of all tokens.  If no exponent meets
    the target, the end of the range that comes closest is taken.
    """
    low, high, p = 0.0, 1.0, F.col("share")
    for _ in range(PASSES):
        step = (high - low) / 2**HALVINGS
        tries = F.explode(F.array(*(F.lit(low + k * step) for k in range(1, 2**HALVINGS)))).alias("t")
        powers = F.pow(p, F.col("t"))
        rows = (
            shares.select("share", tries)
            .groupBy("t")
            .agg(F.sum(powers).alias("z"), F.sum(powers * F.log(p)).alias("s"), F.max(powers / p).alias("r"), F.count("*").alias("n"))
            .select("t", (F.log("z") - F.col("t") * F.col("s") / F.col("z")).alias("entropy"),
                    (F.lit(budget) * F.col("r") / F.col("z")).alias("repeats"), F.log("n").alias("most"))
            .collect()
        )
        if target.entropy is not None:  # entropy falls as the exponent grows
            good = [r.t for r in rows if r.entropy >= target.entropy * r.most]
            low = max(good, default=low)
            high = min([r.t for r in rows if r.t > low], default=high)
        else:  # so does the number of repeats
            good = [r.t for r in rows if r.repeats <= target.repeats]
            high = min(good, default=high)
            low = max([r.t for r in rows if r.t < high], default=low)
    return low if target.entropy is not None else high


def plan_mixture(blocks: DataFrame, target: Target, budget: float, seed: int) -> DataFrame:
    """source, block, pass and position: the blocks that the mixture takes, in the order of each pass over a source.

    ``blocks`` has source, block and tokens.  The last pass takes a block if at
    least half of it fits the budget.
    """
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("own"))
    total = sizes.agg(F.sum("own")).first()[0]
    if not total:
        return blocks.select("source", "block", F.lit(0).alias("pass"), F.lit(0).alias("position")).where("false")
    shares = sizes.select("source", "own", (F.col("own") / total).alias("share"))
    t = find_exponent(shares, target, budget)
    norm = shares.agg(F.sum(F.pow("share", F.lit(t)))).first()[0]
    quota = shares.select(
        F.col("source").alias("of"), "own", (F.pow("share", F.lit(t)) / norm * budget * total).alias("quota")
    )
    # At most BLOCKS rows for each source and pass meet in a window.
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "source", "pass", "block"), "block")
    own = blocks.join(quota, F.col("source").eqNullSafe(F.col("of"))).withColumn("whole", F.floor(F.col("quota") / F.col("own")).cast("int"))
    passes = own.withColumn("pass", F.explode(F.sequence(F.lit(0), "whole")))
    before = F.sum("tokens").over(order) - F.col("tokens")
    fits = (F.col("pass") < F.col("whole")) | (before + F.col("tokens") / 2 <= F.col("quota") - F.col("whole") * F.col("own"))
    placed = passes.select("source", "block", "pass", F.row_number().over(order).alias("position"), fits.alias("fits"))
    return placed.where("fits").drop("fits")


def ordered_mixture(docs: DataFrame, target: Target, budget: float = 1.0, seed: int = 11) -> DataFrame:
    """row (a struct of the columns of ``docs``), pass (from 0) and position for each time the mixture takes a row.

    ``docs`` has doc_id, text and source.  The mixture holds ``budget`` times
    the tokens of ``docs``.  A null source is a source of its own.  Rows that
    repeat are dealt together.  Each pass over a source has an order of its
    own: position (from 1) is that of the row's block.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.coalesce("text", F.lit(""))), F.lit(BLOCKS)).cast("int")
    sizes = docs.select("source", block.alias("block"), size_of().alias("tokens"))
    blocks = stored(sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixture-blocks")
    plan = stored(plan_mixture(blocks, target, budget, seed), "mixture-plan")
    plan = plan.select(F.col("source").alias("of"), F.col("block").alias("taken"), "pass", "position")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", block.alias("block"))
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("taken")))
    return taken.select("row", "pass", "position")


def mix_sources(docs: DataFrame, target: Target, budget: float = 1.0, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` as often as :func:`ordered_mixture` takes them."""
    return ordered_mixture(docs, target, budget, seed).select("row.*")
