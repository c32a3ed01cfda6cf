"""Row-key ranges: fixed even splits, balanced split points and halving.

A row key's position in the key space is the unsigned integer of its first
8 hex digits (0 .. 2**32 - 1).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from cellfeed.functions.keys import key_prefix
from cellfeed.workspace import stored

KEY_BITS = 32
KEY_MAX = (1 << KEY_BITS) - 1

def distinct_keys(cells: DataFrame) -> DataFrame:
    """One row per distinct row_key with its integer position ``k``."""
    return cells.select("row_key").distinct().select("row_key", key_prefix("row_key").alias("k"))


def plan_steps(plans: DataFrame) -> DataFrame:
    """Usable plans with their step: floor((hi - lo) / (n_splits + 1)) >= 1 and lo <= hi."""
    step = F.expr("cast((cast(hi as decimal(20, 0)) - lo) div (n_splits + 1) as bigint)")
    return (
        plans.select("plan_id", "lo", "hi", "n_splits")
        .withColumn("step", step)
        .where((F.col("lo") <= F.col("hi")) & (F.col("step") >= 1))
    )


def range_id(k, lo, hi, n_splits, step):
    """Range of key ``k`` under a plan, null outside [lo, hi]; the last range takes the rest."""
    whole = (k - lo - F.pmod(k - lo, step)) / step  # exact: the quotient has at most KEY_BITS bits
    rid = F.least(whole.cast("bigint"), n_splits.cast("bigint")).cast("int")
    return F.when(k.between(lo, hi), rid)


def _keys_below(keys: DataFrame, points: DataFrame) -> DataFrame:
    """x, below: how many row keys lie below each distinct point x of the key space.

    Keys are counted once by their high half, whose running sums take at most
    2**16 rows; only the keys that share a point's high half are looked at again.
    """
    half = KEY_BITS // 2
    counted = keys.groupBy("k").agg(F.count("*").alias("n")).withColumn("part", F.shiftright("k", half))
    sums = counted.groupBy("part").agg(F.sum("n").alias("n"))
    every = keys.sparkSession.range((1 << half) + 1).select(F.col("id").alias("part"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = every.join(sums, "part", "left").select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    points = points.select("x").distinct().withColumn("part", F.shiftright("x", half))
    near = points.join(counted, "part").where("k < x").groupBy("x").agg(F.sum("n").alias("near"))
    return points.join(before, "part").join(near, "x", "left").select(
        "x", (F.col("before") + F.coalesce("near", F.lit(0))).alias("below")
    )


def key_range_counts(cells: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan and range_id (0..n_splits, empty ranges included): distinct row keys.

    Keys outside a plan's span are counted in one extra row with a null
    range_id, present only when there are some.  A range's count is the
    difference of the keys below its two ends, so keys and plans never meet.
    """
    keys, usable = distinct_keys(cells).select("k"), plan_steps(plans)
    inner = usable.select("plan_id", "lo", "hi", "step", "n_splits", F.explode(F.sequence(F.lit(0), F.col("n_splits"))).alias("range_id"))
    start = F.col("lo") + F.col("range_id").cast("bigint") * F.col("step")
    end = F.when(F.col("range_id") == F.col("n_splits"), F.col("hi")).otherwise(start + F.col("step") - 1)
    spans = inner.select("plan_id", F.col("range_id").cast("int").alias("range_id"), start.alias("range_start"), end.alias("range_end"))
    whole = usable.select("plan_id", F.lit(None).cast("int").alias("range_id"), F.col("lo").alias("range_start"), F.col("hi").alias("range_end"))
    # Points outside the key space have no keys, or all of them, below.
    clip = lambda x: F.greatest(F.lit(0), F.least(F.lit(KEY_MAX + 1), x)).cast("bigint")
    after = F.when(F.col("range_end") > KEY_MAX, KEY_MAX + 1).otherwise(F.col("range_end") + 1)
    spans = spans.unionByName(whole).withColumns({"a": clip(F.col("range_start")), "b": clip(after)})
    points = spans.select(F.explode(F.array("a", "b", F.lit(KEY_MAX + 1).cast("bigint"))).alias("x"))
    below = stored(_keys_below(keys, points), "keys-below")
    at = lambda name: below.select(F.col("x").alias(name), F.col("below").alias(f"below_{name}"))
    counted = spans.withColumn("all", F.lit(KEY_MAX + 1).cast("bigint")).join(at("a"), "a").join(at("b"), "b").join(at("all"), "all")
    inside = F.col("below_b") - F.col("below_a")
    outside = F.col("range_id").isNull()
    return counted.select(
        "plan_id", "range_id", F.when(~outside, F.col("range_start")).alias("range_start"), F.when(~outside, F.col("range_end")).alias("range_end"),
        F.when(outside, F.col("below_all") - inside).otherwise(inside).cast("bigint").alias("row_keys"),
    ).where(~outside | (F.col("row_keys") > 0))


def assign_key_ranges(cells: DataFrame, plan: DataFrame) -> DataFrame:
    """Label each cell with the range_id of its row key under one plan (null outside).

    ``plan`` holds at most one row (one plan_id), so broadcasting it is safe.
    An unusable plan gives every cell a null range.
    """
    usable = plan_steps(plan)
    k = key_prefix("row_key")
    labelled = cells.join(F.broadcast(usable), how="left").withColumn(
        "range_id", range_id(k, F.col("lo"), F.col("hi"), F.col("n_splits"), F.col("step"))
    )
    return labelled.drop("plan_id", "lo", "hi", "n_splits", "step")


def approx_splits(cells: DataFrame, parts: int = 10, accuracy: int = 100_000) -> DataFrame:
    """split_no 1..parts-1 and split_key cutting distinct row keys into equal parts.

    One pass of a mergeable quantile summary; the rank error is at most
    N / ``accuracy``.
    """
    probs = [i / parts for i in range(1, parts)]
    q = distinct_keys(cells).agg(
        F.percentile_approx("k", probs, accuracy).alias("q")
    )
    return q.select(F.posexplode("q").alias("i", "split_key")).select(
        (F.col("i") + 1).cast("int").alias("split_no"), F.col("split_key").cast("bigint")
    )


def halving_ranges(cells: DataFrame, parts: int = 10) -> DataFrame:
    """Split [0, 2**32 - 1] by repeated halving until no range holds more than ceil(N/parts) keys.

    Halving the key space always gives aligned power-of-two ranges, so a range
    at depth d is a d-bit prefix.  Counts per prefix come from a histogram of
    the top 16 bits (at most 65536 rows) for depths up to 16, and from the keys
    of the few oversized 16-bit buckets for deeper levels.  At each depth at
    most ``parts`` prefixes can be oversized, so every table here is bounded.
    """
    keys = stored(distinct_keys(cells).select("k"), "row-keys")
    total = keys.count()
    limit = math.ceil(total / parts)
    half = KEY_BITS // 2

    buckets = keys.groupBy(F.shiftright("k", half).alias("b")).agg(F.count("*").alias("n"))
    shallow = (
        buckets.select(F.explode(F.sequence(F.lit(0), F.lit(half))).alias("d"), "b", "n")
        .groupBy("d", F.expr(f"shiftright(b, {half} - d)").alias("p"))
        .agg(F.sum("n").alias("n"))
    )
    hot = buckets.where(F.col("n") > limit).select("b")
    deep = (
        keys.withColumn("b", F.shiftright("k", half))
        .join(F.broadcast(hot), "b", "left_semi")
        .select(F.explode(F.sequence(F.lit(half + 1), F.lit(KEY_BITS))).alias("d"), "k")
        .groupBy("d", F.expr(f"shiftright(k, {KEY_BITS} - d)").alias("p"))
        .agg(F.count("*").alias("n"))
    )
    levels = stored(shallow.unionByName(deep), "key-levels")

    split = levels.where((F.col("n") > limit) & (F.col("d") < KEY_BITS)).select("d", "p")
    children = split.select(
        (F.col("d") + 1).alias("d"),
        F.explode(F.array(F.col("p") * 2, F.col("p") * 2 + 1)).alias("p"),
    )
    root = levels.where(F.col("d") == 0).select("d", "p")
    if total == 0:
        root = keys.sparkSession.createDataFrame([(0, 0)], "d int, p bigint")
    nodes = children.unionByName(root.where(F.lit(total) <= limit))
    counted = nodes.join(levels, ["d", "p"], "left").select(
        "d", "p", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    final = counted.where((F.col("n") <= limit) | (F.col("d") == KEY_BITS))
    width = F.expr(f"shiftleft(cast(1 as bigint), {KEY_BITS} - d)")
    result = final.select(
        (F.col("p") * width).alias("range_start"),
        (F.col("p") * width + width - 1).alias("range_end"),
        F.col("n").alias("row_keys"),
    )
    return result
