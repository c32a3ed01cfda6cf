"""Reports and maintenance over the stored cell table and incoming writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cellfeed.operators import cells as cell_ops
from cellfeed.operators import ranges
from cellfeed.plans import changes, upkeep
from cellfeed.plans.records import count_by_field, judge, scan_records
from cellfeed.queries.inputs import cell_store, path, table
from cellfeed.schemas import CELL_SCHEMA
from cellfeed.sources.tables import append_bucketed, append_cells, read_bucketed, read_cells, write_new
from cellfeed.workspace import new_folder


# Newest (version, value) per stored cell identity.
VISIBLE_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM cell_store) WHERE rn = 1
"""

SCAN_COLUMN_SQL = """
SELECT row_key, value, version FROM (
  SELECT row_key, value, version, row_number() OVER (PARTITION BY row_key
                                                     ORDER BY version DESC, value DESC) AS rn
  FROM cell_store WHERE family = 'data' AND qualifier = 'json') WHERE rn = 1
"""


def scan_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest data:json value and version of every stored row."""
    return cell_ops.scan_column(cell_store(spark, data_dir), "data", "json")


def _merged_store(spark: SparkSession, data_dir: str) -> str:
    """Append the incoming writes to the store; return the writable layer's path.

    The stored snapshot stays read-only; the writes land in a new layer, and
    the two together are the merged table.
    """
    layer = new_folder(spark, "store-writes")
    writes = table(spark, data_dir, "cell_writes").select("row_key", "family", "qualifier", "value", "version")
    append_cells(writes, layer)
    return layer


MERGED_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM (SELECT row_key, family, qualifier, value, version FROM cell_store
        UNION ALL
        SELECT row_key, family, qualifier, value, version FROM cell_writes)) WHERE rn = 1
"""


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming writes into the store; return the visible table."""
    layer = _merged_store(spark, data_dir)
    return cell_ops.visible_cells(read_cells(spark, path(data_dir, "cell_store"), layer))


def compact_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store to a new path keeping only each cell's visible version."""
    out = new_folder(spark, "compacted")
    write_new(cell_ops.visible_cells(cell_store(spark, data_dir)), out)
    return spark.read.schema(CELL_SCHEMA).parquet(out)


# Buckets of the store's compacted copy: as many tasks can read it at once.
BUCKETS = 64


def scan_compacted_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store into buckets of row keys, then read the newest data:json values from these without a shuffle."""
    out = new_folder(spark, "bucketed")
    append_bucketed(cell_ops.visible_cells(cell_store(spark, data_dir)), out, BUCKETS)
    return cell_ops.scan_column(read_bucketed(spark, out, BUCKETS), "data", "json")


VERSION_HISTORY_SQL = """
WITH g AS (
  SELECT row_key, family, qualifier, count(*) AS stored, count(DISTINCT version) AS versions,
         min(version) AS oldest_version, max(version) AS newest_version
  FROM cell_store GROUP BY row_key, family, qualifier),
v AS (
  SELECT row_key, family, qualifier, version, count(DISTINCT value) AS nv
  FROM cell_store GROUP BY row_key, family, qualifier, version)
SELECT g.*, v.nv >= 2 AS newest_tied
FROM g JOIN v ON g.row_key = v.row_key AND g.family = v.family AND g.qualifier = v.qualifier
             AND g.newest_version = v.version
"""


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: stored rows, distinct versions, oldest, newest and a tie flag."""
    return cell_ops.version_history(cell_store(spark, data_dir))


LATE_WRITES_SQL = f"""
WITH s AS ({VISIBLE_CELLS_SQL}),
w AS (SELECT DISTINCT write_id, row_key, family, qualifier, value, version FROM cell_writes)
SELECT w.write_id, w.row_key, w.family, w.qualifier, w.version,
       s.version AS stored_version, s.version - w.version AS lag_ms
FROM w JOIN s ON w.row_key = s.row_key AND w.family = s.family AND w.qualifier = s.qualifier
WHERE w.version < s.version OR (w.version = s.version AND w.value < s.value)
"""


def late_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming writes that lose to a newer stored value."""
    return cell_ops.late_writes(cell_store(spark, data_dir), table(spark, data_dir, "cell_writes"))


COLUMN_CENSUS_SQL = """
SELECT family, qualifier, count(DISTINCT row_key) AS row_keys,
       count(DISTINCT [row_key, CAST(version AS VARCHAR), value]) AS cells, count(*) AS stored
FROM cell_store GROUP BY family, qualifier
"""


def column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored column: distinct rows, distinct cells and stored rows."""
    return cell_ops.column_census(cell_store(spark, data_dir))


def count_by_author_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the writes, then count feed records per author on the merged table."""
    layer = _merged_store(spark, data_dir)
    merged = read_cells(spark, path(data_dir, "cell_store"), layer)
    return count_by_field(judge(scan_records(merged, "data", "json")))


def record_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of stored feed records that merging the incoming writes adds, removes or changes."""
    return changes.field_changes(cell_store(spark, data_dir), table(spark, data_dir, "cell_writes"))


def author_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each author loses and gains with every day's writes, read back from the log."""
    log = new_folder(spark, "author-changes")
    changes.log_author_changes(cell_store(spark, data_dir), table(spark, data_dir, "cell_writes"), log)
    logged = spark.read.schema("author string, retracted bigint, added bigint, batch_day date").parquet(log)
    return logged.select("batch_day", "author", "retracted", "added")


_KEYS_AND_PLANS = """
k AS (SELECT DISTINCT row_key, CAST('0x' || substr(row_key, 1, 8) AS BIGINT) AS k FROM cell_store),
p AS (SELECT plan_id, lo, hi, n_splits, (hi - lo) // (n_splits + 1) AS step FROM range_plans
      WHERE lo <= hi AND (hi - lo) // (n_splits + 1) >= 1)
"""

KEY_RANGES_SQL = f"""
WITH {_KEYS_AND_PLANS},
r AS (SELECT plan_id, lo, hi, n_splits, step, unnest(range(0, n_splits + 1)) AS range_id FROM p),
a AS (SELECT p.plan_id, least((k.k - p.lo) // p.step, p.n_splits) AS range_id
      FROM k JOIN p ON k.k BETWEEN p.lo AND p.hi),
c AS (SELECT plan_id, range_id, count(*) AS n FROM a GROUP BY plan_id, range_id)
SELECT r.plan_id, CAST(r.range_id AS INTEGER) AS range_id, r.lo + r.range_id * r.step AS range_start,
       CASE WHEN r.range_id = r.n_splits THEN r.hi ELSE r.lo + (r.range_id + 1) * r.step - 1 END AS range_end,
       coalesce(c.n, 0) AS row_keys
FROM r LEFT JOIN c ON r.plan_id = c.plan_id AND r.range_id = c.range_id
UNION ALL
SELECT p.plan_id, NULL, NULL, NULL, count(*) FROM p JOIN k ON NOT (k.k BETWEEN p.lo AND p.hi)
GROUP BY p.plan_id
"""


def key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored row keys per range of every range plan."""
    return ranges.key_range_counts(cell_store(spark, data_dir), table(spark, data_dir, "range_plans"))


# Plan of range_plans used to lay out the range-partitioned copy of the store.
LAYOUT_PLAN_ID = 2


CELLS_BY_KEY_RANGE_SQL = f"""
WITH {_KEYS_AND_PLANS},
c AS ({VISIBLE_CELLS_SQL}),
p2 AS (SELECT * FROM p WHERE plan_id = 2)
SELECT c.row_key, c.family, c.qualifier, c.value, c.version,
       CAST(CASE WHEN k.k BETWEEN p2.lo AND p2.hi THEN least((k.k - p2.lo) // p2.step, p2.n_splits) END
            AS INTEGER) AS range_id
FROM c JOIN k ON c.row_key = k.row_key LEFT JOIN p2 ON TRUE
"""


def write_cells_by_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visible cells partitioned by key range (one folder per range)."""
    visible = cell_ops.visible_cells(cell_store(spark, data_dir))
    plan = table(spark, data_dir, "range_plans").where(F.col("plan_id") == LAYOUT_PLAN_ID)
    labelled = ranges.assign_key_ranges(visible, plan)
    out = new_folder(spark, "by-range")
    # A range's rows meet in a few tasks, so that not every task writes into every range's folder.
    salt = F.pmod(F.xxhash64("row_key"), F.lit(4))
    labelled.repartition("range_id", salt).write.mode("errorifexists").partitionBy("range_id").parquet(out)
    schema = T.StructType(CELL_SCHEMA.fields + [T.StructField("range_id", T.IntegerType())])
    return spark.read.schema(schema).parquet(out)


def approx_key_range_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine split keys cutting the distinct stored row keys into ten even ranges."""
    return ranges.approx_splits(cell_store(spark, data_dir), parts=10)


# Repeated halving of the key space, written as a recursive query.
SPLIT_KEY_SPACE_SQL = """
WITH RECURSIVE k AS (SELECT DISTINCT row_key, CAST('0x' || substr(row_key, 1, 8) AS BIGINT) AS k FROM cell_store),
lim AS (SELECT CAST(ceil(count(*) / 10.0) AS BIGINT) AS m FROM k),
r(a, b) AS (
  SELECT CAST(0 AS BIGINT), CAST(4294967295 AS BIGINT)
  UNION ALL
  SELECT c.a, c.b
  FROM r, lim, (SELECT 0 AS side UNION ALL SELECT 1) s,
       LATERAL (SELECT CASE WHEN s.side = 0 THEN r.a ELSE (r.a + r.b) // 2 + 1 END AS a,
                       CASE WHEN s.side = 0 THEN (r.a + r.b) // 2 ELSE r.b END AS b) c
  WHERE r.a < r.b AND (SELECT count(*) FROM k WHERE k.k BETWEEN r.a AND r.b) > lim.m
),
counted AS (SELECT a, b, (SELECT count(*) FROM k WHERE k.k BETWEEN r.a AND r.b) AS n FROM r)
SELECT a AS range_start, b AS range_end, n AS row_keys FROM counted, lim WHERE NOT (n > m AND a < b)
"""


def split_key_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the key space until no range holds more than a tenth of the row keys."""
    return ranges.halving_ranges(cell_store(spark, data_dir), parts=10)


# The store is read as it was at the start of July 2026 (UTC), in epoch milliseconds.
READ_AT = 1_782_864_000_000

CELLS_AS_OF_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM cell_store WHERE version <= {READ_AT}) WHERE rn = 1
"""


def cells_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as it was at an earlier time, before later versions replaced its cells."""
    return cell_ops.cells_as_of(cell_store(spark, data_dir), READ_AT)


# What is kept of a cell's history: so many versions, none but the newest older than READ_AT.
VERSIONS = 2

TRIMMED_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
  FROM (SELECT row_key, family, qualifier, version, max(value) AS value FROM (
          SELECT row_key, family, qualifier, value, version FROM cell_store
          UNION ALL
          SELECT row_key, family, qualifier, value, version FROM cell_writes)
        GROUP BY row_key, family, qualifier, version))
WHERE rn = 1 OR (rn <= {VERSIONS} AND version >= {READ_AT})
"""


def trim_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming writes and rewrite the store to a new path with a short history of every cell."""
    out = new_folder(spark, "trimmed")
    merged = read_cells(spark, path(data_dir, "cell_store"), _merged_store(spark, data_dir))
    write_new(cell_ops.kept_versions(merged, VERSIONS, READ_AT), out)
    return spark.read.schema(CELL_SCHEMA).parquet(out)


# Writes delivered in these months turn out to be wrong and are taken back.
FAULTY_FROM, FAULTY_UNTIL = "2026-04-01T00:00:00Z", "2026-07-01T00:00:00Z"

REVERTED_CELLS_SQL = f"""
WITH w AS (SELECT row_key, family, qualifier, value, version,
                  written_at >= TIMESTAMPTZ '{FAULTY_FROM}' AND written_at < TIMESTAMPTZ '{FAULTY_UNTIL}' AS gone
           FROM cell_writes),
r AS (SELECT row_key, family, qualifier, value, version, false AS gone FROM cell_store UNION ALL SELECT * FROM w),
n AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn FROM r),
o AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
      FROM r WHERE NOT gone)
SELECT n.row_key, n.family, n.qualifier, CASE WHEN o.value IS NULL THEN 'delete' ELSE 'restore' END AS action,
       o.value, n.version
FROM n LEFT JOIN o ON n.row_key = o.row_key AND n.family = o.family AND n.qualifier = o.qualifier AND o.rn = 1
WHERE n.rn = 1 AND n.value IS DISTINCT FROM o.value
"""


def revert_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming writes, then take back the faulty ones; return the cells restored or deleted."""
    layer, writes = _merged_store(spark, data_dir), table(spark, data_dir, "cell_writes")
    faulty = (F.col("written_at") >= F.lit(FAULTY_FROM).cast("timestamp")) & (F.col("written_at") < F.lit(FAULTY_UNTIL).cast("timestamp"))
    return upkeep.revert_writes(cell_store(spark, data_dir), writes, faulty, layer)
