"""What changes when feed records are replaced: their fields, their authors and the cells they leave behind.

For the reports on a batch of writes, only rows that the writes touch are read past the first join, and each row's
versions are combined before their payloads are parsed.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from cellfeed.functions.json import parse_payloads
from cellfeed.operators.cells import visible_cells
from cellfeed.plans.records import counted_field, flatten_cells, judge, scan_records


def _column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))


def _parsed(text: str | None):
    """The JSON value of ``text``; a number becomes a tuple of its digits, which equals nothing else."""
    return None if text is None else json.loads(text, parse_int=lambda n: (n,), parse_float=lambda n: (n,))


@F.arrow_udf(T.BooleanType())
def _same_json(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist())
    return pa.array([_parsed(a) == _parsed(b) for a, b in pairs], pa.bool_())


def field_changes(store: DataFrame, writes: DataFrame, family: str = "data", qualifier: str = "json") -> DataFrame:
    """row_key, field, change, old_value, new_value: top-level fields that merging ``writes`` changes.

    ``change`` is ``added``, ``removed`` or ``changed``.  Values compare as
    JSON: by type, then by text; objects match in any order of their keys.
    Rows that the store does not hold yet are left out, and a payload that is
    not an object has no fields.
    """
    incoming = _column(writes, family, qualifier).select("row_key", "value", "version")
    held = _column(store, family, qualifier).select("row_key", "value", "version")
    held = held.join(incoming.select("row_key").distinct(), "row_key", "left_semi")
    both = held.withColumn("stored", F.lit(True)).unionByName(incoming.withColumn("stored", F.lit(False)))
    cell = F.struct("version", "value")
    rows = both.groupBy("row_key").agg(F.max(F.when(F.col("stored"), cell)).alias("old"), F.max(cell).alias("new"))
    replaced = rows.where(F.col("old").isNotNull() & ~F.col("old.value").eqNullSafe(F.col("new.value")))
    sides = F.array(
        F.struct(F.lit("old").alias("side"), F.col("old.value").alias("payload")),
        F.struct(F.lit("new").alias("side"), F.col("new.value").alias("payload")),
    )
    parsed = parse_payloads(replaced.select("row_key", F.inline(sides)), types=True)
    fields = parsed.select("row_key", "side", F.inline("entries"))

    def entry(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct("type", "value"))).alias(side)

    pairs = fields.groupBy("row_key", F.col("key").alias("field")).agg(entry("old"), entry("new"))
    pairs = pairs.where(~F.col("old").eqNullSafe(F.col("new")))
    # Only arrays and objects can differ as text and still be equal.
    nested = (F.col("old.type") == F.col("new.type")) & F.col("old.type").isin("array", "object")
    compared = pairs.withColumn(
        "same", _same_json(*[F.when(nested, F.col(f"{side}.value")) for side in ("old", "new")])
    )
    return compared.where(~(F.coalesce(nested, F.lit(False)) & F.col("same"))).select(
        "row_key",
        "field",
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
    )


def author_changes(store: DataFrame, writes: DataFrame, family: str = "data", qualifier: str = "json") -> DataFrame:
    """batch_day, author, retracted, added: records each author loses and gains day by day.

    ``writes`` are merged in one batch for each UTC day of ``written_at``.  A
    row's author changes when its newest payload does; writes that lose to a
    newer version, and repeated ones, change nothing.  A write without a time
    counts as merged before the first day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int"))
    incoming = _column(writes, family, qualifier).select("row_key", "value", "version", day.alias("batch_day"))
    held = _column(store, family, qualifier).select("row_key", "value", "version")
    held = held.join(incoming.select("row_key").distinct(), "row_key", "left_semi")
    # The stored rows come first: a null day sorts before all others.
    versions = held.withColumn("batch_day", F.lit(None).cast("date")).unionByName(incoming)
    best = versions.groupBy("row_key", "batch_day").agg(F.max(F.struct("version", "value")).alias("cell"))
    in_order = Window.partitionBy("row_key").orderBy("batch_day")
    before = F.max("cell").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Only payloads that win on their day are parsed.
    winners = best.withColumn("before", before).where(F.col("before").isNull() | (F.col("cell") > F.col("before")))
    records = winners.select("row_key", "batch_day", F.col("cell.value").alias("payload"))
    authors = judge(records).select("row_key", "batch_day", counted_field().alias("author"))
    moves = authors.withColumn("old", F.lag("author").over(in_order)).where(
        F.col("batch_day").isNotNull() & ~F.col("author").eqNullSafe(F.col("old"))
    )
    sides = F.array(
        F.struct(F.col("old").alias("author"), F.lit(1).alias("retracted"), F.lit(0).alias("added")),
        F.struct(F.col("author"), F.lit(0).alias("retracted"), F.lit(1).alias("added")),
    )
    return (
        moves.select("batch_day", F.inline(sides))
        .where(F.col("author").isNotNull())
        .groupBy("batch_day", "author")
        .agg(F.sum("retracted").cast("bigint").alias("retracted"), F.sum("added").cast("bigint").alias("added"))
    )


def log_author_changes(store: DataFrame, writes: DataFrame, log: str) -> None:
    """Write :func:`author_changes` to ``log``, a folder for each day; a repeated run replaces its days."""
    changes = author_changes(store, writes)
    days = changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_day")
    days.parquet(log)


def purge_stale_cells(store: DataFrame, flattened: DataFrame, out: str, family: str = "data",
                      qualifier: str = "json") -> tuple[str, str]:
    """Part the flattened table into cells that a flatten of ``store`` still gives, and stale ones.

    Returns the two locations below ``out``, which must be new: the cleaned
    table and the removed cells.  A location without cells does not exist.
    """
    keys = ["row_key", "family", "qualifier"]
    current = flatten_cells(judge(scan_records(store, family, qualifier), field=None), family)
    marks = current.select(*keys, F.lit(False).alias("found"))
    parted = visible_cells(flattened).join(marks, keys, "left").withColumn("stale", F.coalesce("found", F.lit(True)))
    parted.drop("found").write.mode("errorifexists").partitionBy("stale").parquet(out)
    return f"{out}/stale=false", f"{out}/stale=true"
