"""Fixed schemas shared by the cell tables, reject tables and counters."""

from pyspark.sql import types as T

# One stored cell version.  The identity of a cell is (row_key, family, qualifier).
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]
CELL_IDENTITY = ["row_key", "family", "qualifier"]

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [T.StructField("author", T.StringType()), T.StructField("count", T.LongType())]
)
