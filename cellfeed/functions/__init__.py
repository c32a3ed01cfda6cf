"""Column-level building blocks: keys, byte escapes, JSON object parsing, line splitting."""

from cellfeed.functions.keys import content_key, escape_bytes, key_prefix
from cellfeed.functions.json import (
    STRICT_JSON,
    parse_payloads,
    entries_map,
    top_level_types,
)

__all__ = [
    "content_key",
    "escape_bytes",
    "key_prefix",
    "STRICT_JSON",
    "parse_payloads",
    "entries_map",
    "top_level_types",
]
