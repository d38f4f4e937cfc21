"""JSON checks and field extraction on text columns, using Spark's variant parser.

``try_parse_json`` alone accepts trailing text after the first value (``{"a":1} x``). Text is accepted as
one complete JSON value only when it also parses inside a wrapper object ``{"k": <text>, "z": 0}`` that
then has exactly two keys: any trailing text either breaks the wrapper or adds/removes keys.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


_STRING = r'"[^"\\\x00-\x1f]{0,1000}+"'
_SCALAR = rf"(?:{_STRING}|-?(?:0|[1-9][0-9]{{0,30}}+)(?:\.[0-9]{{1,30}}+)?|true|false|null)"
_FIELD = rf"[ \t\r\n]*+{_STRING}[ \t\r\n]*+:[ \t\r\n]*+{_SCALAR}[ \t\r\n]*+"
FLAT_OBJECT = rf"^\{{{_FIELD}(?:,{_FIELD}){{0,30}}+\}}\z"
"""An object of a few plain strings, numbers and the like. Such text is valid JSON, which this tells much faster than parsing."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"k":'), text, F.lit(',"z":0}'))


def parse_json(text: Column | str) -> Column:
    """Variant of a JSON text; NULL when it does not parse. An object may repeat a name, and then the last value counts.

    The parser takes that rule from a session setting, which is set here because expressions have no option for it.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(_col(text))


def parse_wrapped(text: Column | str) -> Column:
    """Variant of the wrapper object around the text; NULL when the wrapper does not parse."""
    return parse_json(_wrapped(_col(text)))


def is_complete_json(text: Column | str, wrapped_parse: Column | None = None) -> Column:
    """True when the text is exactly one valid JSON value (strict quoting, nothing after it).
    ``wrapped_parse`` may pass an already computed ``parse_wrapped(text)``. Flat objects aren't parsed for it."""
    t = _col(text)
    w = parse_wrapped(t) if wrapped_parse is None else wrapped_parse
    return F.when(t.rlike(FLAT_OBJECT), F.lit(True)).otherwise(w.isNotNull() & (F.size(F.json_object_keys(_wrapped(t))) == 2))


def payload_of(wrapped_parse: Column) -> Column:
    """The parsed text itself, taken from its wrapper object (no second parse)."""
    return F.try_variant_get(wrapped_parse, "$.k", "variant")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def json_scalar_text(parsed: Column, name: str, text: Column | str) -> Column:
    """Field ``name`` of a parsed object as sent, when it is a string, number or boolean; NULL for absent
    fields, JSON null, objects and arrays. The parser drops a number's closing zeros, so its digits are taken
    from ``text``, the object's JSON, if they mean the same number."""
    v = F.try_variant_get(parsed, _path(name), "variant")
    kind = F.schema_of_variant(v)
    scalar = (kind == "STRING") | kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "DOUBLE", "FLOAT", "BOOLEAN")
    value = F.try_variant_get(parsed, _path(name), "string")
    sent = F.regexp_extract(_col(text), rf'"{re.escape(name)}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = sent.try_cast("double") == value.try_cast("double")
    return F.when(scalar & (kind != "STRING") & same, sent).when(scalar, value)


def json_string_field(parsed: Column, name: str) -> Column:
    """Field ``name`` of a parsed object when it is a JSON string; any other value counts as NULL."""
    v = F.try_variant_get(parsed, _path(name), "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(parsed, _path(name), "string"))
