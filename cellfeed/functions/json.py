"""Strict parsing of JSON payloads into top-level entries.

A payload is an object only when it is exactly one standard JSON object with
JSON white space around it.  Spark's JSON reader accepts trailing text, so the
payload is parsed inside an array that ends with an object holding the
payload's own MD5; the parse is accepted only when exactly that ending comes
back.  A payload cannot contain its own digest, so it cannot forge the ending.

The reader also refuses long keys and deep nesting, and turns nested numbers
beyond the range of doubles into strings.  Such payloads, which are rare, are
cut into tokens and checked by :func:`cut_object` instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# Reader options that turn off every leniency of the JSON reader.
STRICT_JSON = {
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "maxNumLen": "2147483647",
    "maxStringLen": "2147483647",
}


# A value whose text the JSON reader may not give in the fewest digits: a long number, or one with a large exponent.
_LONG_NUMBER = r":[ \t\r\n]*-?[0-9.]+(?:[eE][+-]?[0-9]{2}|(?<=[0-9.]{16}))"


def number_text(text: Column) -> Column:
    """A JSON number's text in the fewest digits that read back as the same double; integers stay as they are.

    The JVM writes some doubles with more digits than they need (``2e23`` as
    1.9999999999999998E23).  A number beyond the range of doubles is Infinity.
    """
    x = text.try_cast("double")
    rounded = [F.format_string(f"%.{n}e", x) for n in (14, 15, 16)]
    digits = F.coalesce(*[F.when(r.try_cast("double") == x, r) for r in rounded])
    exponent = F.regexp_extract(digits, r"e([+-][0-9]+)$", 1).try_cast("int").cast("string")
    scientific = F.concat(F.regexp_replace(digits, r"(\.[0-9]+?)0*e.*$", "$1"), F.lit("E"), exponent)
    plain = F.regexp_replace(digits.try_cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    mended = F.coalesce(F.when(text.contains("E"), scientific).otherwise(plain), text)
    return F.when(text.endswith('Infinity"'), F.regexp_replace(text, '"', "")).when(
        text.contains(".") & (F.length(text) > 16), mended
    ).otherwise(text)


def _guarded(payload: Column, digest: Column) -> Column:
    return F.concat(F.lit("["), payload, F.lit(',{"":"'), digest, F.lit('"}]'))


# What the JSON reader takes at most: characters of a key, and levels of nesting, less those that the guard adds.
_KEY_LIMIT, _NESTING_LIMIT = 50_000, 990

# One JSON token; a character that starts none is a token of its own.
_TOKEN = (
    r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null|[^ \t\r\n]"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value found once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _next_token(acc: Column, token: Column) -> Column:
    """Check one more token of a payload, and note its number if it is a top-level key.

    ``open`` holds the brackets around the token, and ``want`` what may come
    next: a [v]alue, an array's first value or its [e]nd, an object's first
    [k]ey or its end, the [n]ext key after a comma, a [c]olon, a [s]eparator
    or an end, or nothing when [d]one.  A token that does not fit makes it [x].
    """
    opened, want = acc["open"], acc["want"]
    inside = F.right(opened, F.lit(1))
    string = token.startswith('"') & (token != '"')
    scalar = string | token.isin("true", "false", "null") | token.rlike("^-?[0-9]")
    key, value = string & want.isin("k", "n"), want.isin("v", "e")
    begins = value & token.isin("{", "[")
    ends = ((token == "}") & (inside == "{") & want.isin("k", "s")) | ((token == "]") & (inside == "[") & want.isin("e", "s"))
    return F.struct(
        (acc["at"] + 1).alias("at"),
        F.when(begins, F.concat(opened, token)).when(ends, F.left(opened, F.length(opened) - 1)).otherwise(opened).alias("open"),
        F.when(key, "c")
        .when(value & scalar, "s")
        .when(begins, F.when(token == "{", "k").otherwise("e"))
        .when((token == ":") & (want == "c"), "v")
        .when((token == ",") & (want == "s"), F.when(inside == "{", "n").otherwise("v"))
        .when(ends, F.when(F.length(opened) == 1, "d").otherwise("s"))
        .otherwise("x")
        .alias("want"),
        F.when(key & (opened == "{"), F.array_append(acc["keys"], acc["at"])).otherwise(acc["keys"]).alias("keys"),
    )


def cut_object(payload: Column) -> Column:
    """``array<struct<key, value, type>>`` of a payload's top-level entries, or null if it is not one JSON object.

    For keys of any length and any depth of nesting.  Arrays and objects keep
    the text of their tokens, without white space; the JSON reader renders
    all other values.
    """
    first_token = F.struct(
        F.lit(1).alias("at"), F.lit("").alias("open"), F.lit("v").alias("want"), F.array().cast("array<int>").alias("keys")
    )

    def nested(value: Column) -> Column:
        return F.get(value, 0).isin("{", "[")

    def entries(tokens: Column, keys: Column) -> Column:
        # A value lies between its key's colon and the comma before the next key, or the last bracket.
        stops = F.slice(F.concat(F.slice(keys, 2, F.size(keys)), F.array(F.size(tokens) + 1)), 1, F.size(keys))
        values = F.zip_with(keys, stops, lambda key, stop: F.slice(tokens, key + 2, stop - key - 3))
        # All keys and plain values are read as one array of strings, where no length is refused.
        plain = lambda key, v: F.concat_ws(",", F.get(tokens, key - 1), F.when(nested(v), "null").otherwise(F.get(v, 0)))
        texts = lambda vs: F.from_json(
            F.concat(F.lit("["), F.array_join(F.zip_with(keys, vs, plain), ","), F.lit("]")), "array<string>", STRICT_JSON
        )
        return _let(values, lambda vs: _let(texts(vs), lambda read: F.transform(vs, lambda v, i: entry(v, F.get(read, 2 * i), F.get(read, 2 * i + 1)))))

    def entry(value: Column, key: Column, text: Column) -> Column:
        first = F.get(value, 0)
        kind = (
            F.when(first == "{", "object")
            .when(first == "[", "array")
            .when(first.startswith('"'), "string")
            .when(first == "null", "null")
            .when(first.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        shown = F.when(nested(value), F.array_join(value, "")).when(kind == "number", number_text(text)).otherwise(text)
        return F.struct(key.alias("key"), shown.alias("value"), kind.alias("type"))

    def cut(tokens: Column) -> Column:
        whole = lambda end: F.when((F.get(tokens, 0) == "{") & (end["want"] == "d"), entries(tokens, end["keys"]))
        return _let(F.aggregate(tokens, first_token, _next_token), whole)

    return _let(F.regexp_extract_all(payload, F.lit(_TOKEN), 0), cut)


def _refused_for_size(payload: Column) -> Column:
    brackets = F.length(payload) - F.length(F.translate(payload, "[{", ""))
    return (F.length(payload) > _KEY_LIMIT) | (brackets > _NESTING_LIMIT)


def parse_payloads(
    df: DataFrame,
    payload: str = "payload",
    out: str = "entries",
    field: str | None = None,
    types: bool = False,
) -> DataFrame:
    """Add ``out``: the top-level entries of each payload, or null for non-objects.

    ``out`` is ``array<struct<key string, value string>>`` in source order with
    repeated keys reduced to their last occurrence.  Values are rendered as
    text: strings unquoted, numbers and booleans as JSON text, arrays and
    objects as compact JSON, JSON null as a null value.

    With ``field`` set, ``{field}_is_string`` tells whether that top-level key
    holds a JSON string (last occurrence, case-sensitive).  With ``types`` set,
    each entry also carries ``type``, the JSON type name of its value.

    The parse runs once per row: it sits behind a generator, so the optimizer
    cannot copy it into pushed-down filters.
    """
    p = F.col(payload)
    digest = F.md5(p)
    parts = [
        F.from_json(_guarded(p, digest), "array<map<string,string>>", STRICT_JSON).alias("arr"),
        digest.alias("digest"),
    ]
    if field is not None:
        parts.append(
            F.from_json(p, f"struct<`{field}`: variant>", STRICT_JSON)
            .getField(field)
            .alias("fv")
        )
    # Without ``types``, only numbers whose text may need mending make the types worth finding.
    found = top_level_types(p)
    parts.append((found if types else F.when(p.rlike(_LONG_NUMBER), found)).alias("types"))

    def read(parse: Column) -> Column:
        """The entries as the JSON reader gives them, or null."""
        arr = parse["arr"]
        ok = (
            F.coalesce(F.size(arr) == 2, F.lit(False))
            & F.coalesce(F.try_element_at(F.get(arr, 1), F.lit("")) == parse["digest"], F.lit(False))
            & F.get(arr, 0).isNotNull()
        )

        def entry(e: Column, i: Column) -> Column:
            kind = F.get(parse["types"], i)
            value = F.when(kind == "number", number_text(e["value"])).otherwise(e["value"])
            return F.struct(e["key"].alias("key"), value.alias("value"), kind.alias("type"))

        return F.when(ok, F.transform(F.map_entries(F.get(arr, 0)), entry))

    def result(parse: Column, entries: Column) -> Column:
        # A nested number beyond the range of doubles came back as a string.
        beyond = F.exists(entries, lambda e: e["value"].rlike(r'^[\[{].*"-?Infinity"'))
        cut = F.when(F.when(entries.isNull(), _refused_for_size(p)).otherwise(beyond), cut_object(p))
        return _let(cut, lambda c: chosen(parse, F.coalesce(c, entries), c.isNotNull()))

    def chosen(parse: Column, entries: Column, was_cut: Column) -> Column:
        keys, n = F.transform(entries, lambda e: e["key"]), F.size(entries)
        # Keep the last occurrence of each key.
        last = _let(F.reverse(keys), lambda back: F.filter(entries, lambda e, i: n - F.array_position(back, e["key"]) == i))
        columns = [last.alias("entries")]
        if field is not None:
            string = F.coalesce(parse["fv"].isNotNull() & (F.schema_of_variant(parse["fv"]) == "STRING"), F.lit(False))
            held = F.exists(last, lambda e: (e["key"] == field) & (e["type"] == "string"))
            columns.append(F.when(was_cut, held).otherwise(string).alias("is_string"))
        return F.struct(*columns)

    parsed = F.transform(F.array(F.struct(*parts)), lambda parse: _let(read(parse), lambda entries: result(parse, entries)))
    # The outer form keeps the optimizer from repeating the parse in a filter for empty arrays, which do not occur.
    staged = df.select("*", F.explode_outer(parsed).alias("_parse"))
    entries = F.col("_parse.entries")
    if not types:
        entries = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    staged = staged.withColumn(out, entries)
    if field is not None:
        staged = staged.withColumn(f"{field}_is_string", F.col("_parse.is_string"))
    return staged.drop("_parse")


def entries_map(entries: Column | str) -> Column:
    """``map<string,string>`` of de-duplicated entries (null stays null)."""
    e = F.col(entries) if isinstance(entries, str) else entries
    return F.map_from_entries(e)


def entry_value(entries: Column | str, key: str) -> Column:
    """Value text of ``key`` among the entries (null when absent or JSON null)."""
    e = F.col(entries) if isinstance(entries, str) else entries
    return F.get(F.filter(e, lambda x: x["key"] == F.lit(key)), 0)["value"]


def has_key(entries: Column | str, key: str) -> Column:
    e = F.col(entries) if isinstance(entries, str) else entries
    return F.exists(e, lambda x: x["key"] == F.lit(key))


# Collapsing rules that turn a valid JSON text into a short token string:
# strings -> S, numbers -> N, true/false -> B, null -> Z, white space removed.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?[0-9][0-9.eE+\-]*"


def top_level_types(payload: Column | str) -> Column:
    """JSON type names of the top-level values of a valid object, in source order.

    Repeated keys are included, so the array lines up with the raw entries.
    The text is collapsed to one token per scalar and folded character by
    character to find the first token of each value at depth one.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    c = F.regexp_replace(p, _STRING, "S")
    c = F.regexp_replace(c, _NUMBER, "N")
    c = F.regexp_replace(c, "true|false", "B")
    c = F.regexp_replace(c, "null", "Z")
    c = F.regexp_replace(c, r"[ \t\r\n]+", "")
    chars = F.split(c, "")
    init = F.struct(
        F.lit(0).alias("d"),
        F.lit(False).alias("e"),
        F.array().cast("array<string>").alias("t"),
    )

    def step(acc, ch):
        d, e, t = acc["d"], acc["e"], acc["t"]
        name = (
            F.when(ch == "{", "object")
            .when(ch == "[", "array")
            .when(ch == "S", "string")
            .when(ch == "N", "number")
            .when(ch == "B", "boolean")
            .when(ch == "Z", "null")
        )
        take = (d == 1) & e & name.isNotNull()
        new_t = F.when(take, F.array_append(t, name)).otherwise(t)
        new_e = F.when(take, F.lit(False)).when((d == 1) & (ch == ":"), F.lit(True)).otherwise(e)
        new_d = F.when(ch.isin("{", "["), d + 1).when(ch.isin("}", "]"), d - 1).otherwise(d)
        return F.struct(new_d.alias("d"), new_e.alias("e"), new_t.alias("t"))

    return F.aggregate(chars, init, step)["t"]


_SHORT = {"\b": "b", "\t": "t", "\n": "n", "\f": "f", "\r": "r"}
_CONTROLS = {chr(k): "\\" + _SHORT.get(chr(k), f"u{k:04X}") for k in range(0x20)}


def quoted(text: Column) -> Column:
    """``text`` as a JSON string that escapes only what it must."""
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    # Few texts hold control characters, which take a pass each.
    clean = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(_CONTROLS[c])), _CONTROLS, escaped)
    return F.concat(F.lit('"'), F.when(text.rlike(r"[\x00-\x1f]"), clean).otherwise(escaped), F.lit('"'))


# The part of a text that may stand in a JSON string as it is, then a quotation mark or backslash that may not.
_UNESCAPED = r'\G((?:[^"\\]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+)(["\\])'


def resolve_escapes(text: Column) -> Column:
    """``text`` with its JSON string escapes resolved once; any other backslash stays."""
    string = F.concat(F.lit('["'), F.regexp_replace(text, _UNESCAPED, r"$1\\$2"), F.lit('"]'))
    read = F.from_json(string, "array<string>", {**STRICT_JSON, "allowUnquotedControlChars": "true"})
    return F.when(text.contains("\\"), F.get(read, 0)).otherwise(text)
