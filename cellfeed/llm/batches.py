"""Taking texts out of Arrow batches."""

from __future__ import annotations

import pyarrow as pa


def strings(column: pa.Array) -> list[str]:
    """The column as Python strings; null is "" and bytes that are no UTF-8 become U+FFFD."""
    try:
        return [x or "" for x in column.to_pylist()]
    except UnicodeDecodeError:
        raw = column.cast(pa.binary()).to_pylist()
        return [(x or b"").decode("utf-8", "replace") for x in raw]
