"""cellfeed: line-delimited JSON feeds turned into sparse keyed cell tables, on Spark.

The library imports feed lines under content-hash row keys, flattens each JSON
record into cells, routes chosen fields to separate tables, counts records per
author, and keeps cell tables as append-only Parquet with newest-version-wins
reads.  Everything is expressed with DataFrame operations so that Catalyst and
the shuffle machinery scale it out.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "queries"]
