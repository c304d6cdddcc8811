"""Strict JSON parsing on top of Spark's lenient parser.

`from_json` stops reading after the first value. These parsers wrap the text in an array followed
by a sentinel, so trailing content either fails to parse or displaces the sentinel. Store the
parsed result in a column before extracting the value to avoid parsing the text twice.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that input text cannot spoof it.
_END_SENTINEL = secrets.token_hex(8)
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def encode_json_string(text: Column | str) -> Column:
    """Encode `text` as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def parse_value(text: Column) -> Column:
    """Parse any JSON value. Pass the result to `get_value_text`."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)


def get_value_text(parsed: Column | str) -> Column:
    """Extract the value from a `parse_value` result, or null if the input was not valid JSON.

    Strings are returned unquoted, and other values as compact JSON.
    """
    return F.when(F.get(parsed, 1) == _END_SENTINEL, F.get(parsed, 0))


def parse_object(text: Column, member_names: Sequence[str]) -> Column:
    """Parse the named members of a JSON object. Pass the result to `get_object_members`."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    schema = StructType(
        [StructField(name, StringType()) for name in (*member_names, _END_SENTINEL)]
    )
    return F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)


def get_object_members(parsed: Column | str) -> Column:
    """Extract a struct of strings from a `parse_object` result, or null for a non-object.

    Duplicate keys resolve to the last value. Missing and null members are both returned as null.
    """
    return F.when(F.get(parsed, 1)[_END_SENTINEL].isNotNull(), F.get(parsed, 0))


def get_raw_member(text: Column, name: str) -> Column:
    """Extract a member of a valid JSON object, preserving the original number formatting.

    The parser would rewrite 0.0001 as 1.0E-4, so numbers pass through it as sentinel-tagged
    strings. This is much slower than `parse_object`.
    """
    quoted = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_END_SENTINEL}<$2>"')
    member = F.from_json(quoted, StructType([StructField(name, StringType())]))[name]
    return F.regexp_replace(member, f'"?{_END_SENTINEL}<(.*?)>"?', "$1")
