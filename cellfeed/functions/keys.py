"""Row keys and printable byte escapes, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def content_key(col: Column | str) -> Column:
    """Row key of a line: lower-case hex MD5 of its UTF-8 bytes, exactly as written."""
    return F.md5(F.col(col) if isinstance(col, str) else col)


def key_prefix(row_key: Column | str) -> Column:
    """Unsigned integer of the first 8 hex digits of a row key (0 .. 4294967295)."""
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    return F.conv(F.substring(rk, 1, 8), 16, 10).cast("bigint")


# Bytes kept as they are by the escape: printable ASCII 0x20..0x7E except the backslash 0x5C.
_KEPT = r"\x20-\x5B\x5D-\x7E"


def escape_bytes(col: Column | str) -> Column:
    """Render a string's UTF-8 bytes as printable ASCII.

    Every byte outside 0x20..0x7E, and the backslash, becomes the four
    characters ``\\xHH`` (upper-case hex); other bytes stay.  The text is cut
    into runs of kept and escaped bytes, so the work per value grows with the
    number of runs rather than with the number of bytes.
    """
    c = F.col(col) if isinstance(col, str) else col
    # One character per byte, so runs can be matched with a regular expression.
    latin = F.decode(F.encode(c, "UTF-8"), "ISO-8859-1")
    runs = F.regexp_extract_all(latin, F.lit(f"[{_KEPT}]+|[^{_KEPT}]+"), 0)
    rendered = F.transform(
        runs,
        lambda run: F.when(run.rlike(f"^[{_KEPT}]"), run).otherwise(
            F.regexp_replace(F.hex(F.encode(run, "ISO-8859-1")), "(..)", r"\\x$1")
        ),
    )
    return F.when(c.isNotNull(), F.array_join(rendered, ""))


def unescape_bytes(text: Column) -> Column:
    """The string whose bytes :func:`escape_bytes` rendered; bytes that are no UTF-8 are replaced."""
    runs = F.regexp_extract_all(text, F.lit(r"[^\\]++|(?:\\x[0-9A-F]{2})++|\\"), 0)
    as_bytes = lambda run: F.make_valid_utf8(F.unhex(F.replace(run, F.lit("\\x"), F.lit(""))).cast("string"))
    return F.array_join(F.transform(runs, lambda run: F.when(run.startswith("\\x"), as_bytes(run)).otherwise(run)), "")
