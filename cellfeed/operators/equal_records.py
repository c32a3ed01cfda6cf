"""Records that are the same JSON object, however they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellfeed.functions.canonical import canonical_json
from cellfeed.functions.json import parse_payloads, quoted
from cellfeed.workspace import stored


def equal_records(records: DataFrame) -> DataFrame:
    """``first_key`` and ``records`` for each record whose payload is an object: the least row_key of equal ones, and their number.

    Key order, white space and escapes do not matter; a repeated key has its
    last value, and numbers are equal if their parsed text is.  Columns other
    than the payload stay.  Records are parsed once; what is shuffled is a
    digest for each, combined before the shuffle.
    """
    parsed = parse_payloads(records, types=True).where("entries is not null")
    value = lambda e: F.when(e["type"] == "string", quoted(e["value"])).otherwise(F.coalesce(e["value"], F.lit("null")))
    members = F.transform("entries", lambda e: F.concat(quoted(e["key"]), F.lit(":"), value(e)))
    text = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    others = [c for c in records.columns if c != "payload"]
    digests = stored(parsed.select(*others, F.sha2(canonical_json(text), 256).alias("_digest")), "record-digests")
    groups = digests.groupBy("_digest").agg(F.min("row_key").alias("first_key"), F.count("*").alias("records"))
    return digests.join(groups, "_digest").drop("_digest")
