"""Line splitting of raw file bytes, with the rules of a Hadoop-style line reader.

Bytes are viewed one character per byte (ISO-8859-1), split at LF, CR or
CRLF, and each line is turned back into bytes and decoded as UTF-8 with
invalid sequences replaced by U+FFFD, one per maximal subpart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# UTF-8 byte order mark, seen one character per byte.
_BOM = "^ï»¿"


def split_lines(content: Column) -> Column:
    """``array<binary>`` of the lines in ``content`` (terminators removed).

    A final terminator does not start another line, empty content has no
    lines, blank lines are kept and a leading UTF-8 BOM is dropped.
    """
    text = F.regexp_replace(F.decode(content, "ISO-8859-1"), _BOM, "")
    parts = F.split(text, "\r\n|\r|\n", -1)
    n = F.size(parts)
    trimmed = (
        F.when(text == "", F.array().cast("array<string>"))
        .when(text.rlike("[\r\n]\\z"), F.slice(parts, 1, n - 1))
        .otherwise(parts)
    )
    return F.transform(trimmed, lambda s: F.encode(s, "ISO-8859-1"))


def decode_line(raw: Column) -> Column:
    """UTF-8 text of a line's bytes, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def is_valid_line(raw: Column) -> Column:
    """True when a line's bytes are valid UTF-8."""
    return F.is_valid_utf8(raw.cast("string"))


def hidden_path(path: Column, root: str) -> Column:
    """True when the file name, or a folder below ``root``, starts with '_' or '.'; never for ``root`` itself.

    The paths may differ in how they write the file system: ``file:/a`` is ``/a``.
    """
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root, path = re.sub(scheme, "", root).rstrip("/") + "/", F.regexp_replace(path, scheme, "")
    rel = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    return rel.rlike(r"(^|/)[_.]") & (path != root.rstrip("/"))
