"""Plain-Python model of the record rules, used as a brute-force check.

It restates the rules row by row with the standard json module, independently
of the Spark expressions under test.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import re
from decimal import Decimal

JSON_WS = " \t\n\r"


def _reject_constant(name):
    raise ValueError(name)


def parse_object(payload):
    """List of (key, value) pairs of a strict JSON object, or None."""
    if payload is None:
        return None
    if not payload.strip(JSON_WS).startswith("{"):
        return None
    try:
        pairs = json.loads(
            payload, object_pairs_hook=lambda p: ("__obj__", p), parse_constant=_reject_constant
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, tuple):
        return None
    return pairs[1]


def java_double(x: float) -> str:
    """Java's Double.toString for finite doubles (shortest round-trip digits)."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    d = Decimal(repr(abs(x))).normalize()
    _, digits, exp = d.as_tuple()
    ds = "".join(map(str, digits))
    e = len(ds) + exp - 1
    if 1e-3 <= abs(x) < 1e7:
        text = format(d, "f")
        return sign + (text if "." in text else text + ".0")
    return sign + ds[0] + "." + (ds[1:] or "0") + "E" + str(e)


def render(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, tuple) and v and v[0] == "__obj__":
        return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "__obj__":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def last_wins(pairs):
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return list(out.items())


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, tuple):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return "string"


def reasons(payload, field="author", link="link"):
    pairs = parse_object(payload)
    if pairs is None:
        return "not_object", "not_object", "not_object"
    entries = last_wins(pairs)
    d = dict(entries)
    if any(v is None for _, v in entries):
        flat = route = "null_value"
    elif not entries:
        flat = route = "empty_object"
    else:
        flat = None
        if link in d and len(d) == 1:
            route = "no_info"
        elif link not in d:
            route = "no_link"
        else:
            route = None
    if field not in d or d[field] is None:
        count = "missing_field"
    elif not isinstance(d[field], str):
        count = "not_string"
    else:
        count = None
    return flat, route, count


def escape(value: str) -> str:
    out = []
    for b in value.encode("utf-8"):
        if 0x20 <= b <= 0x7E and b != 0x5C:
            out.append(chr(b))
        else:
            out.append("\\x%02X" % b)
    return "".join(out)


def legacy_text(value: str) -> str:
    return escape(value).replace("\\", "\\\\")


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def file_lines(path: str, content: bytes, root="/ingest/drop/"):
    """(line_no, text, valid) of a raw file under the line reader's rules, or None if hidden."""
    rel = path[len(root):] if path.startswith(root) else path
    if re.search(r"(^|/)[_.]", rel):
        return None
    data = gzip.decompress(content) if path.endswith(".gz") else content
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    if not data:
        return []
    parts = re.split(rb"\r\n|\r|\n", data)
    if data.endswith(b"\n") or data.endswith(b"\r"):
        parts = parts[:-1]
    out = []
    for i, raw in enumerate(parts, 1):
        try:
            text = raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            text = raw.decode("utf-8", "replace")
            valid = False
        out.append((i, text, valid))
    return out
