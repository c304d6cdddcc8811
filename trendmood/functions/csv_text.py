"""Parsing of whole CSV files stored in a string column, which `from_csv` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD = rf'(?:{_OPEN_QUOTE}"|(?!")){_UNQUOTED_TEXT}'
_ANY_FIELD = rf'(?:{_OPEN_QUOTE}"?)?+{_UNQUOTED_TEXT}'


def split_csv_records(file_text: Column | str) -> Column:
    """The records of a file, without blank lines. An unclosed quote runs to the file's end."""
    record_pattern = rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(file_text, F.lit(record_pattern), 1), "")


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_ANY_FIELD})"), 1
    )


def is_closed(field: Column) -> Column:
    """Return false if the field has an unclosed quote."""
    return field.rlike(rf"\A{_CLOSED_FIELD}\z")


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled ones. Requires `is_closed(field)`."""
    quoted_pattern = rf'\A"((?:[^"]++|"")*+)"({_UNQUOTED_TEXT})'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    value = F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2))
    return F.when(field.startswith('"'), value).otherwise(field)
