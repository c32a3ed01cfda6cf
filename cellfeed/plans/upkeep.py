"""Keeping derived tables true: refreshing them after writes, and taking back lines that should not have been imported.

Tables only grow, so a cell is deleted by a newer version without a value, and
read with :func:`~cellfeed.operators.cells.live_cells`.  Changes are worked out
and stored before any table takes them; a run that was interrupted can be
repeated, and finds only what is left to change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellfeed.functions.canonical import canonical_json
from cellfeed.functions.keys import content_key
from cellfeed.operators.cells import visible_cells
from cellfeed.plans.records import flatten_cells, judge_typed, route_info, route_link
from cellfeed.schemas import CELL_IDENTITY
from cellfeed.sources.tables import append_cells, now_version, read_output
from cellfeed.workspace import stored

# What each derived table holds of a judged record.
DERIVED = {"flat": flatten_cells, "info": route_info, "link": route_link}


def _cells_of(spark: SparkSession, tables: dict[str, str], keys: DataFrame) -> DataFrame:
    """The newest version, deletions included, of all cells that the tables hold for the row ``keys``."""
    held = lambda path: visible_cells(read_output(spark, path).join(keys, "row_key", "left_semi"))
    return reduce(DataFrame.unionByName, [held(path).withColumn("target", F.lit(name)) for name, path in tables.items()])


def _apply(changes: DataFrame, tables: dict[str, str]) -> None:
    """Append each table's changed cells, as versions newer than those that they replace."""
    newer = F.greatest(F.lit(now_version()), F.coalesce(F.col("version") + 1, F.lit(0)))
    for name, path in tables.items():
        append_cells(changes.where(F.col("target") == name).withColumn("version", newer), path)


def refresh_tables(spark: SparkSession, store: list[str], writes: DataFrame, tables: dict[str, str],
                   family: str = "data", qualifier: str = "json") -> DataFrame:
    """Merge ``writes`` into the cell store and make the derived tables match; return the changed cells.

    ``store`` names the store's locations, of which the last takes the writes.
    ``tables`` gives the paths of the flat, info and link tables.  Only rows
    that the writes touch are read past the first joins, and only cells that
    differ are written.  Arrays and objects that are equal as JSON do not
    differ.  Result: target, row_key, family, qualifier, action (put or
    delete), value and the version replaced.
    """
    column = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    incoming = writes.where(column).select("row_key", "value", "version")
    touched = incoming.select("row_key").distinct()
    held = read_output(spark, *store).where(column).select("row_key", "value", "version")
    held = held.join(touched, "row_key", "left_semi").withColumn("held", F.lit(True))
    cell = F.struct("version", "value")
    rows = held.unionByName(incoming.withColumn("held", F.lit(False))).groupBy("row_key").agg(
        F.max(F.when(F.col("held"), cell)).alias("old"), F.max(cell).alias("new")
    )
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}.value").alias("payload")) for s in ("old", "new")])
    # The three jobs read the parsed records, so these are stored once.
    judged = stored(judge_typed(rows.select("row_key", F.inline(sides))), "judged-writes")
    given = reduce(
        DataFrame.unionByName,
        [job(judged, family, carry=("side",)).withColumn("target", F.lit(name)) for name, job in DERIVED.items()],
    )
    keys = ["target", *CELL_IDENTITY]
    side = lambda s: F.max(F.when(F.col("side") == s, F.col("value"))).alias(s)
    given = given.groupBy(*keys).agg(side("old"), side("new"))
    both = given.join(_cells_of(spark, tables, touched), keys, "full")
    # The table holds only text: the record before the writes tells whether a cell was an array or object.
    nested = (F.col("old.type") == F.col("new.type")) & F.col("new.type").isin("array", "object")
    unlike = nested & (F.col("value") != F.col("new.text"))
    as_json: list[Column] = [canonical_json(F.when(unlike, c)) for c in (F.col("value"), F.col("new.text"))]
    same = F.col("value").eqNullSafe(F.col("new.text")) | F.coalesce(as_json[0] == as_json[1], F.lit(False))
    changes = both.where(~same).select(
        *keys, F.when(F.col("new").isNull(), "delete").otherwise("put").alias("action"), F.col("new.text").alias("value"), "version"
    )
    changes = stored(changes, "changed-cells")
    _apply(changes, tables)
    append_cells(writes, store[-1])
    return changes


def withdraw_lines(lines: DataFrame, withdrawn: Column, tables: dict[str, str], line: str = "line") -> DataFrame:
    """Delete all cells of imported lines that only ``withdrawn`` rows of ``lines`` hold; return these cells.

    ``tables`` gives the paths of the raw table and of all tables made from
    it, whose row keys are the lines' content keys.  A line that any other row
    holds stays.  Result: target, row_key, family, qualifier, version.
    """
    gone = lines.groupBy(line).agg(F.bool_and(withdrawn).alias("gone")).where("gone")
    keys = stored(gone.select(content_key(line).alias("row_key")), "withdrawn-keys")
    held = _cells_of(lines.sparkSession, tables, keys).where("value is not null")
    removed = stored(held.select("target", *CELL_IDENTITY, "version"), "withdrawn-cells")
    _apply(removed.withColumn("value", F.lit(None).cast("string")), tables)
    return removed


def revert_writes(store: DataFrame, writes: DataFrame, withdrawn: Column, path: str) -> DataFrame:
    """Take back merged writes: give each cell that shows one of them what it would hold without it.

    ``store`` holds the cells from before the merge, ``writes`` all that was
    merged since, and ``path`` takes the changes.  A value that another write
    or the store holds under the same version stays.  A change is one version newer than
    what it replaces, so that any later write still wins.  Result: row_key,
    family, qualifier, action (restore or delete), value and the version replaced.
    """
    marked = writes.select(*CELL_IDENTITY, "value", "version", F.coalesce(withdrawn, F.lit(False)).alias("gone"))
    touched = marked.where("gone").select(*CELL_IDENTITY).distinct()
    rows = store.select(*CELL_IDENTITY, "value", "version", F.lit(False).alias("gone")).unionByName(marked)
    cell = F.struct("version", "value")
    sides = rows.join(touched, CELL_IDENTITY, "left_semi").groupBy(*CELL_IDENTITY).agg(
        F.max(cell).alias("shown"), F.max(F.when(~F.col("gone"), cell)).alias("left")
    )
    changes = sides.where(~F.col("shown.value").eqNullSafe(F.col("left.value"))).select(
        *CELL_IDENTITY, F.when(F.col("left.value").isNull(), "delete").otherwise("restore").alias("action"),
        F.col("left.value").alias("value"), F.col("shown.version").alias("version"),
    )
    changes = stored(changes, "reverted-cells")
    append_cells(changes.withColumn("version", F.col("version") + 1), path)
    return changes
