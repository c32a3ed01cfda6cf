"""A form of JSON text that is the same for all texts of equal values."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F, types as T


class Digits(str):
    """A number, which equals only numbers of the same text."""

    __repr__ = str.__str__


def _canonical(text: str | None) -> str | None:
    # Objects become sorted tuples; a repeated key keeps its last value.
    pairs = lambda found: tuple(sorted(dict(found).items()))
    if text is None:
        return None
    return ascii(json.loads(text, object_pairs_hook=pairs, parse_int=Digits, parse_float=Digits, parse_constant=Digits))


@F.arrow_udf(T.StringType())
def canonical_json(text: pa.Array) -> pa.Array:
    """Text that two JSON texts share exactly if they are equal but for key order, white space and escapes."""
    return pa.array([_canonical(t) for t in text.to_pylist()], pa.string())
