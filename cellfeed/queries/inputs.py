"""Named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellfeed.plans.records import judge, scan_records
from cellfeed.schemas import CELL_SCHEMA

# Root of the drop folder that raw feed files were collected from; hidden
# files are judged by the path components below it.
DROP_FOLDER = "/ingest/drop/"


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, name))


def cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cells, read with the fixed cell schema."""
    return spark.read.schema(CELL_SCHEMA).parquet(path(data_dir, "cell_store"))


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_key, payload: the newest data:json value of every stored row."""
    return scan_records(cell_store(spark, data_dir), "data", "json")


def judged(spark: SparkSession, data_dir: str, legacy: bool = False) -> DataFrame:
    """Stored feed records parsed and judged by all three jobs."""
    return judge(scanned(spark, data_dir), legacy=legacy)
